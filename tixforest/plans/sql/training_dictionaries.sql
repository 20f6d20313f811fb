SELECT attribute, value, id FROM training_dictionary
