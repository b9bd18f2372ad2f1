"""Reference SQL (DuckDB) for the graph jobs, over the raw inpatient tables."""

from cohortspark.operators.random_walk import ALPHA, RANK_DIGITS, STEPS

# Scores are compared by their significant digits
RANK_KEY = f"""CASE WHEN score = 0 THEN 0 ELSE round(score / pow(10.0, floor(log10(abs(score)))), {RANK_DIGITS - 1})
    * pow(10.0, floor(log10(abs(score)))) END"""

GRAPH_SQL = """
ev AS (
  SELECT 'lab' AS kind, subject_id, date, lab_name AS name, value, CAST(NULL AS INTEGER) AS sequence
  FROM lab WHERE value IS NOT NULL AND value <> ''
  UNION ALL SELECT 'diagnostic', subject_id, date, code, NULL, sequence FROM diagnostic
  UNION ALL SELECT 'medication', subject_id, date, med_name, NULL, NULL FROM medication
), latest AS (
  SELECT kind, subject_id, name, date, value, sequence FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, subject_id, name
                                 ORDER BY date DESC, value DESC NULLS LAST, sequence DESC NULLS LAST) AS rn
    FROM ev) t WHERE rn = 1
), pv AS (
  SELECT subject_id AS id, sex, dob, coalesce(dod, '') AS dod FROM patient
  UNION ALL
  SELECT DISTINCT subject_id, NULL, NULL, NULL FROM latest WHERE subject_id NOT IN (SELECT subject_id FROM patient)
), concepts AS (
  SELECT (SELECT max(id) FROM pv) + row_number() OVER (
           ORDER BY CASE kind WHEN 'diagnostic' THEN 0 WHEN 'lab' THEN 1 ELSE 2 END, name) AS id, kind, name
  FROM (SELECT DISTINCT kind, name FROM latest) c
), vertices AS (
  SELECT id, 'patient' AS kind, CAST(NULL AS VARCHAR) AS name, sex, dob, dod FROM pv
  UNION ALL SELECT id, kind, name, NULL, NULL, NULL FROM concepts
), edges AS (
  SELECT l.subject_id AS src, c.id AS dst, l.kind, l.date, l.value, l.sequence
  FROM latest l JOIN concepts c ON l.kind = c.kind AND l.name = c.name
  UNION ALL
  SELECT c.id, l.subject_id, l.kind, l.date, l.value, l.sequence
  FROM latest l JOIN concepts c ON l.kind = c.kind AND l.name = c.name
), weights AS (
  SELECT src, dst, CAST(1.0 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS weight FROM edges
), nsets AS (
  SELECT p.subject_id, coalesce(s.concepts, CAST([] AS BIGINT[])) AS concepts,
         CAST(coalesce(len(s.concepts), 0) AS INTEGER) AS n
  FROM patient p LEFT JOIN (SELECT src AS subject_id, list(dst ORDER BY dst) AS concepts FROM edges GROUP BY src) s
  ON p.subject_id = s.subject_id
), source AS (
  SELECT min(subject_id) AS sid FROM patient
), pairs AS (
  SELECT a.subject_id AS id1, b.subject_id AS id2,
         CASE WHEN len(a.concepts) + len(b.concepts) = 0 THEN 0.0
              ELSE CAST(len(list_intersect(a.concepts, b.concepts)) AS DOUBLE)
                   / (len(a.concepts) + len(b.concepts) - len(list_intersect(a.concepts, b.concepts))) END AS similarity
  FROM nsets a JOIN nsets b ON a.subject_id < b.subject_id
)"""

LOAD_PATIENTS_SQL = "SELECT CAST(subject_id AS BIGINT) AS subject_id, sex, dob, coalesce(dod, '') AS dod FROM patient"
LOAD_GRAPH_EVENTS_SQL = f"WITH {GRAPH_SQL} SELECT kind, subject_id, date, name, value, sequence FROM ev"
LATEST_EVENTS_SQL = f"WITH {GRAPH_SQL} SELECT kind, subject_id, name, date, value, sequence FROM latest"
PATIENT_LINKS_SQL = f"""WITH {GRAPH_SQL}
SELECT kind, subject_id, name, events, date, value, sequence
FROM latest JOIN (SELECT kind, subject_id, name, count(*) AS events FROM ev GROUP BY ALL) n USING (kind, subject_id, name)"""
GRAPH_VERTICES_SQL = f"WITH {GRAPH_SQL} SELECT id, kind, name, sex, dob, dod FROM vertices"
GRAPH_EDGES_SQL = f"WITH {GRAPH_SQL} SELECT src, dst, kind, date, value, sequence FROM edges"
TRANSITION_WEIGHTS_SQL = f"WITH {GRAPH_SQL} SELECT src, dst, weight FROM weights"
PATIENT_NEIGHBOR_SETS_SQL = f"WITH {GRAPH_SQL} SELECT subject_id, concepts, n FROM nsets"
PATIENT_GRAPH_JOB_SQL = f"""WITH {GRAPH_SQL}
SELECT v.id, v.kind, v.name, CAST(count(e.src) AS BIGINT) AS out_degree
FROM vertices v LEFT JOIN edges e ON e.src = v.id GROUP BY v.id, v.kind, v.name"""

SCORED_AGAINST_SOURCE = """scored AS (
  SELECT x.subject_id,
         CASE WHEN len(s.concepts) + len(x.concepts) = 0 THEN 0.0
              ELSE CAST(len(list_intersect(s.concepts, x.concepts)) AS DOUBLE)
                   / (len(s.concepts) + len(x.concepts) - len(list_intersect(s.concepts, x.concepts))) END AS similarity
  FROM nsets x JOIN nsets s ON s.subject_id = (SELECT sid FROM source)
  WHERE x.subject_id <> (SELECT sid FROM source)
), jaccard_top AS (
  SELECT CAST(row_number() OVER (ORDER BY similarity DESC, subject_id) AS INTEGER) AS rank, subject_id, similarity
  FROM scored ORDER BY similarity DESC, subject_id LIMIT 10
)"""

JACCARD_TOP_K_SQL = f"WITH {GRAPH_SQL}, {SCORED_AGAINST_SOURCE} SELECT rank, subject_id, similarity FROM jaccard_top"

JACCARD_ALL_PAIRS_SQL = f"WITH {GRAPH_SQL} SELECT id1, id2, similarity FROM pairs"
JACCARD_SIMILAR_PAIRS_SQL = f"WITH {GRAPH_SQL} SELECT id1, id2, similarity FROM pairs WHERE similarity >= 0.5"
JACCARD_TOP_K_ALL_PATIENTS_SQL = f"""WITH {GRAPH_SQL}, both_ways AS (
  SELECT id1 AS subject_id, id2 AS other_id, similarity FROM pairs
  UNION ALL SELECT id2, id1, similarity FROM pairs
)
SELECT subject_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY similarity DESC, other_id) AS rank FROM both_ways) t
WHERE rank <= 10"""


def _walk_steps() -> str:
    keep = 1.0 - ALPHA
    parts = ["w0 AS (SELECT (SELECT sid FROM source) AS id, CAST(1.0 AS DOUBLE) AS score)"]
    for t in range(1, STEPS + 1):
        parts.append(
            f"w{t} AS (SELECT id, sum(score) AS score FROM ("
            f"SELECT e.dst AS id, s.score * ({keep!r} * e.weight) AS score FROM w{t - 1} s JOIN weights e ON s.id = e.src "
            f"UNION ALL SELECT (SELECT sid FROM source), {ALPHA!r}) u GROUP BY id)"
        )
    return ",\n".join(parts)


WALK_SQL = f"""{GRAPH_SQL},
{_walk_steps()},
scores AS (
  SELECT v.id, v.kind, coalesce(w.score, 0.0) AS score FROM vertices v LEFT JOIN w{STEPS} w ON v.id = w.id
), walk_top AS (
  SELECT CAST(row_number() OVER (ORDER BY {RANK_KEY} DESC, subject_id) AS INTEGER) AS rank,
         subject_id, score
  FROM (SELECT p.subject_id, coalesce(s.score, 0.0) AS score FROM patient p LEFT JOIN scores s ON s.id = p.subject_id
        WHERE p.subject_id <> (SELECT sid FROM source)) c
  ORDER BY {RANK_KEY} DESC, subject_id LIMIT 10
)"""

RANDOM_WALK_SCORES_SQL = f"WITH {WALK_SQL} SELECT id, kind, score FROM scores"
RANDOM_WALK_TOP_K_SQL = f"WITH {WALK_SQL} SELECT rank, subject_id, score FROM walk_top"
GRAPH_SIMILARITY_JOB_SQL = f"""WITH {WALK_SQL}, {SCORED_AGAINST_SOURCE}
SELECT 'jaccard' AS method, rank, subject_id, similarity AS score FROM jaccard_top
UNION ALL SELECT 'random_walk', rank, subject_id, score FROM walk_top"""
