"""What goes with a ticket: repeats, places and hours, single attributes and their combinations."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES
from tixforest.operators.dictionary import attribute_values, decode, encode, number_values
from tixforest.operators.frequent_sets import frequent_sets
from tixforest.operators.profile import most_frequent
from tixforest.plans.history import fiscal_year_bounds, issue_date
from tixforest.plans.inputs import all_year_dictionary, tickets
from tixforest.session import ensure_checkpoint_dir
from tixforest.sources.extracts import ALL_YEARS, HOLDOUT_YEARS

VEHICLE = ("plate_id", "registration_state")
UNREAD_PLATE = "000UNK0"

# The attributes that may be conditions of a violation; its description only repeats the code.
CONDITIONS: tuple[str, ...] = tuple(a for a in ATTRIBUTES if a != "violation_description")


def known_vehicle():
    """Whether a row names its vehicle: plate and state are there, and the plate was read."""
    return F.col("plate_id").isNotNull() & (F.col("plate_id") != UNREAD_PLATE) & F.col("registration_state").isNotNull()


def repeat_ticket_factors(spark: SparkSession, folder: str, within_days: int = 365) -> DataFrame:
    """Which attribute values of a vehicle's first ticket go with a further one soon after.

    A vehicle is a plate with its state. Its first row is the earliest delivered one (then lowest
    summons number, then earliest year); if such rows tie, each attribute takes null if there is
    one, else the first value in byte order. It repeats if another summons number was delivered at
    most ``within_days`` later. Vehicles first seen in the last year are left out, as no full year
    follows. ``lift`` is the repeat rate over that of all vehicles, null if none repeats."""
    rows = tickets(spark, folder).where(known_vehicle())
    # The least of each struct is the first row's value; null sorts first. A vehicle with very many rows
    # is reduced before every shuffle: to one row per ticket, then to its first two tickets.
    firsts = [F.min(F.struct("extracted_at", "fiscal_year", a)).alias(a) for a in ATTRIBUTES]
    per_ticket = rows.groupBy(*VEHICLE, "summons_number").agg(F.min("extracted_at").alias("at"), *firsts)
    order = Window.partitionBy(*VEHICLE).orderBy("at", "summons_number")
    first_two = per_ticket.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= 2)
    vehicles = first_two.groupBy(*VEHICLE).agg(
        F.max(F.when(F.col("nth") == 1, F.struct("at", *ATTRIBUTES))).alias("first"),
        F.max(F.when(F.col("nth") == 2, F.col("at"))).alias("next_at"),
    ).where(F.col(f"first.{ATTRIBUTES[0]}.fiscal_year") < max(ALL_YEARS))
    soon = F.col("next_at") <= F.col("first.at") + F.make_dt_interval(F.lit(within_days))
    values = vehicles.select(
        F.coalesce(soon, F.lit(False)).cast("bigint").alias("repeats"), *[F.col(f"first.{a}.{a}").alias(a) for a in ATTRIBUTES]
    ).unpivot(["repeats"], list(ATTRIBUTES), "attribute", "value")
    counts = values.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n_vehicles"), F.sum("repeats").alias("n_repeat"))
    overall = counts.groupBy("attribute").agg((F.sum("n_repeat") / F.sum("n_vehicles")).alias("overall"))
    rate = F.col("n_repeat") / F.col("n_vehicles")
    return counts.join(F.broadcast(overall), "attribute").select(
        "attribute", "value", "n_vehicles", "n_repeat", rate.alias("repeat_rate"),
        F.try_divide(rate, F.col("overall")).alias("lift"),
    )


def ticket_hour(col: str = "violation_time"):
    """The hour, 0 to 23, of a time such as ``0915A`` or ``1230P``; null if it is malformed."""
    text = F.col(col)
    hour = F.substring(text, 1, 2).cast("int") % 12 + F.when(F.endswith(text, F.lit("P")), 12).otherwise(0)
    return F.when(text.rlike(r"\A(0[1-9]|1[0-2])[0-5][0-9][AP]\z"), hour).cast("int")


def ticket_rate_by_place_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per hour for each precinct, weekday (1 = Monday) and hour of the day, and how that
    compares with the precinct's average hour.

    Repeated rows, and corrections of anything but place and time, count once. Tickets with an
    impossible date or time, or a date outside the fiscal years covered, are left out. Hours in
    which no ticket fell are listed as well."""
    start, end = fiscal_year_bounds(min(ALL_YEARS))[0], fiscal_year_bounds(max(ALL_YEARS))[1]
    days = [start + dt.timedelta(i) for i in range((end - start).days + 1)]
    per_weekday = [sum(d.isoweekday() == w for d in days) for w in range(1, 8)]
    keys = ["summons_number", "violation_precinct", "issue_date", "violation_time"]
    date = issue_date()
    kept = tickets(spark, folder).select(*keys).distinct().select(
        "violation_precinct", (F.weekday(date) + 1).alias("weekday"), ticket_hour().alias("hour")
    ).where(date.between(F.lit(start), F.lit(end)) & F.col("hour").isNotNull())
    counts = kept.groupBy("violation_precinct", "weekday", "hour").agg(F.count(F.lit(1)).alias("n"))
    # Every precinct gets all 168 hours with a count of 0, to which the observed ones are added.
    hours = F.explode(F.array(*[F.struct(F.lit(w).alias("weekday"), F.lit(h).alias("hour")) for w in range(1, 8) for h in range(24)]))
    every = counts.select("violation_precinct").distinct().select("violation_precinct", hours.alias("t"))
    every = every.select("violation_precinct", "t.weekday", "t.hour", F.lit(0).cast("bigint").alias("n"))
    filled = counts.unionByName(every).groupBy("violation_precinct", "weekday", "hour").agg(F.sum("n").alias("n_tickets"))
    per_hour = F.col("n_tickets") / F.element_at(F.array(*[F.lit(n) for n in per_weekday]), F.col("weekday"))
    average = F.sum("n_tickets").over(Window.partitionBy("violation_precinct")) / F.lit(24 * len(days))
    return filled.select("violation_precinct", "weekday", "hour", "n_tickets", per_hour.alias("tickets_per_hour"),
                         (per_hour / average).alias("ratio"))


def pair_counts(encoded: DataFrame, held_out: Column) -> DataFrame:
    """For every two attributes ``a`` and ``b``, how many rows have each pair of value numbers: those not
    ``held_out`` as ``n_before``, the others as ``n_after``. Names are added only once the rows are counted."""
    names = list(combinations(ATTRIBUTES, 2))
    pairs = [F.struct(F.lit(i).alias("pair"), F.col(a).alias("value_a"), F.col(b).alias("value_b")) for i, (a, b) in enumerate(names)]
    rows = encoded.select(held_out.alias("held_out"), F.inline(F.array(*pairs)))
    counts = rows.groupBy("pair", "value_a", "value_b").agg(
        F.count_if(~F.col("held_out")).alias("n_before"), F.count_if("held_out").alias("n_after"))
    a, b = (F.get(F.array(*[F.lit(own[i]) for own in names]), F.col("pair")) for i in (0, 1))
    return counts.select(a.alias("a"), b.alias("b"), "value_a", "value_b", "n_before", "n_after")


def single_attribute_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """How well each attribute alone foretells each other one in FY2023.

    The guess for a ticket is the target value that went most often with its attribute value in
    FY2021-22, or the most frequent one of all if that value is new (ties: null first, then byte
    order). ``gain`` compares the accuracy with always guessing the most frequent value."""
    ensure_checkpoint_dir(spark)
    held_out = F.col("fiscal_year").isin(list(HOLDOUT_YEARS))
    # Value numbers sort like the values, null first, and take a fraction of their room.
    rows = encode(tickets(spark, folder).select("fiscal_year", *ATTRIBUTES), all_year_dictionary(spark, folder))
    counts = pair_counts(rows, held_out).checkpoint()
    either_way = counts.selectExpr("a attribute", "b target", "value_a value", "value_b outcome", "n_before", "n_after")
    either_way = either_way.union(counts.selectExpr("b", "a", "value_b", "value_a", "n_before", "n_after"))

    # Each target's own counts, from the pairs with its first partner.
    own = either_way.where(F.col("attribute") == F.when(F.col("target") == ATTRIBUTES[0], ATTRIBUTES[1]).otherwise(ATTRIBUTES[0]))
    own = own.groupBy("target", "outcome").agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    usual = own.groupBy("target").agg(
        most_frequent(F.struct("outcome"), F.col("n_before")).alias("usual"), F.sum("n_after").alias("n_rows"),
        F.min_by("n_after", F.when(F.col("n_before") > 0, F.struct(-F.col("n_before"), "outcome"))).alias("n_usual"),
    )
    # A new value has no guess of its own, so its tickets are compared with the usual outcome.
    guesses = either_way.groupBy("target", "attribute", "value").agg(
        F.min_by("n_after", F.when(F.col("n_before") > 0, F.struct(-F.col("n_before"), "outcome"))).alias("n_hit"))
    new = guesses.where(F.col("n_hit").isNull()).select("target", "attribute", F.struct("value").alias("new_value"))
    by_guess = guesses.groupBy("target", "attribute").agg(F.sum("n_hit").alias("n"))
    usual_rows = either_way.join(F.broadcast(usual.select("target", "usual")), "target").where(
        F.col("outcome").eqNullSafe(F.col("usual.outcome"))).select(
        "target", "attribute", F.struct("value").alias("new_value"), "n_after")
    by_usual = usual_rows.join(new, ["target", "attribute", "new_value"]).groupBy("target", "attribute").agg(F.sum("n_after").alias("n"))
    correct = by_guess.union(by_usual).groupBy("target", "attribute").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_correct"))
    accuracy = F.try_divide(F.col("n_correct"), F.col("n_rows"))
    rank = F.row_number().over(Window.partitionBy("target").orderBy(F.col("n_correct").desc(), "attribute"))
    return correct.join(F.broadcast(usual), "target").select(
        "target", "attribute", "n_correct", accuracy.alias("accuracy"),
        (accuracy - F.try_divide(F.col("n_usual"), F.col("n_rows"))).alias("gain"), rank.alias("rank"),
    )


def violation_patterns(spark: SparkSession, folder: str, min_share: float = 0.001) -> DataFrame:
    """Combinations of attribute values that go with a violation, each with its confidence and lift.

    A pattern is a violation code with one or more conditions; it is listed if at least ``min_share``
    of all rows have them all. ``n_matching`` counts the rows with the conditions whatever the code.
    Null is never a condition. Values that are too rare by themselves get no id, so that no
    combination with them is ever formed."""
    ensure_checkpoint_dir(spark)
    columns = ("violation_code", *CONDITIONS)
    rows = tickets(spark, folder).select(*columns)
    total = rows.count()
    needed = max(math.ceil(Fraction(str(min_share)) * total), 1)
    values = attribute_values(rows, columns).where(F.col("value").isNotNull()).groupBy("attribute", "value").count()
    dictionary = number_values(values.where(F.col("count") >= needed).select("attribute", "value"))
    sets = frequent_sets(encode(rows, dictionary, columns), total, needed)
    codes = sets.where(reduce(and_, [F.col(c) < 0 for c in CONDITIONS])).select("violation_code", F.col("n").alias("n_code"))
    matching = sets.where(F.col("violation_code") < 0).drop("violation_code").withColumnRenamed("n", "n_matching")
    patterns = sets.where(F.col("violation_code") >= 0).join(matching, list(CONDITIONS)).join(codes, "violation_code")
    confidence = F.col("n") / F.col("n_matching")
    return decode(patterns, dictionary, columns).select(
        *columns, F.col("n").alias("n_rows"), "n_matching",
        confidence.alias("confidence"), (confidence / (F.col("n_code") / F.lit(total))).alias("lift"),
    )
