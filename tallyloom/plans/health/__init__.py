"""Patient records: the warehouse load, demographics, conditions and measurements."""
