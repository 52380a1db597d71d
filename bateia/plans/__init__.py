"""Silver and Gold table definitions, expressed as lazy DataFrame plans that perform no writes."""
