"""Jobs of `(spark, source_dir) -> DataFrame` over a registry folder.

`records` cleans raw records step by step, `warehouse` builds, stores and reads the star,
`reports` answers reporting, quality and history questions, `pages` works on fetched HTML,
`maintenance` keeps stored data current, `matching` links and clusters facilities, and
`models` trains Spark ML models; `reference_sql` holds DuckDB SQL the tests compare with.
"""
