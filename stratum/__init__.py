"""Layered batch loads on Spark: typed bronze tables kept current by keyed upserts, a wide silver join, export and load audit."""
