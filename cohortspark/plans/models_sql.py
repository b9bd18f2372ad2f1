"""Reference SQL (DuckDB) for the signal loader."""

_SAMPLES = ", ".join(f"X{i}" for i in range(1, 179))
_COMPLETE = " AND ".join(f"X{i} IS NOT NULL" for i in range(1, 179))

LOAD_SIGNALS_SQL = f"""
SELECT sample_id, [{_SAMPLES}]::FLOAT[] AS signal, CAST(y - 1 AS INTEGER) AS label, split
FROM (SELECT DISTINCT ON (sample_id) * FROM seizure_signals WHERE {_COMPLETE}) s"""
