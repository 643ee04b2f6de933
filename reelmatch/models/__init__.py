"""MLlib models that impute missing values in the collected data. Model size does not grow with data volume."""
