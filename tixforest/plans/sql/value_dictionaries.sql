SELECT attribute, value, id FROM dictionary
