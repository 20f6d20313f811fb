SELECT attribute, value, count(*)::BIGINT AS n_entries, min(id)::BIGINT AS min_id, max(id)::BIGINT AS max_id
FROM prior_dictionary GROUP BY attribute, value HAVING count(*) > 1
