"""facstar: a PySpark engine that turns scraped health-facility registry records into a
queryable star schema, and answers reporting, quality and matching questions over it."""
