"""Hospital stays as visit sequences for the mortality model.

``code_map``: (category, idx) over training-split categories.
``sequences``: (SUBJECT_ID, visits array<array<int>>, label, split) with visits in
admission-time order (ties by HADM_ID) and codes inside a visit by SEQ_NUM, then id.
Per-patient lists are built with one ``groupBy``; matrices and batches are computed
inside each row or over windows of one batch, never over a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.parsing import icd9_category
from cohortspark.session import dense_index

BATCH_SIZE = 32
ADMIT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def admit_time(text: str | Column) -> Column:
    """Admission time text (yyyy-MM-dd HH:mm:ss) as an instant, independent of the session zone."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(ADMIT_FORMAT + "XXX"))


def code_map(diagnoses_icd: DataFrame, train_split: str = "train") -> DataFrame:
    """Dense 0-based id per rolled-up category seen in the training split."""
    cats = (
        diagnoses_icd.where((F.col("split") == train_split) & F.col("ICD9_CODE").isNotNull())
        .select(icd9_category(F.col("ICD9_CODE").cast("string")).alias("category"))
        .distinct()
    )
    return dense_index(cats, ["category"], "idx").select("category", F.col("idx").cast("int").alias("idx"))


def visit_codes(diagnoses_icd: DataFrame, codes: DataFrame) -> DataFrame:
    """(HADM_ID, codes): mapped code ids of each stay by SEQ_NUM, then id; repeats kept."""
    mapped = (
        diagnoses_icd.where(F.col("ICD9_CODE").isNotNull())
        .select("HADM_ID", "SEQ_NUM", icd9_category(F.col("ICD9_CODE").cast("string")).alias("category"))
        .join(codes, "category")
    )
    return mapped.groupBy("HADM_ID").agg(
        F.sort_array(F.collect_list(F.struct("SEQ_NUM", "idx"))).alias("_c")
    ).select("HADM_ID", F.transform("_c", lambda x: x["idx"]).alias("codes"))


def sequences(admissions: DataFrame, stay_codes: DataFrame, mortality: DataFrame) -> DataFrame:
    """(SUBJECT_ID, visits, label, split) for every patient with a stay that has codes."""
    stays = admissions.select("SUBJECT_ID", "HADM_ID", "ADMITTIME", "split").dropDuplicates(["HADM_ID"])
    visits = stays.join(stay_codes, "HADM_ID").select(
        "SUBJECT_ID", "split", F.struct(admit_time("ADMITTIME").alias("t"), "HADM_ID", "codes").alias("_v")
    )
    per_patient = visits.groupBy("SUBJECT_ID").agg(
        F.sort_array(F.collect_list("_v")).alias("_vs"), F.min("split").alias("split")
    )
    labels = mortality.select("SUBJECT_ID", F.col("MORTALITY").cast("int").alias("label"))
    return per_patient.join(labels, "SUBJECT_ID", "left").select(
        "SUBJECT_ID", F.transform("_vs", lambda v: v["codes"]).alias("visits"), "label", "split"
    )


def visit_matrices(seqs: DataFrame) -> DataFrame:
    """(SUBJECT_ID, split, visit, code, count): nonzero cells of each visits x vocabulary matrix."""
    per_visit = seqs.select("SUBJECT_ID", "split", F.posexplode("visits").alias("visit", "codes"))
    cells = F.transform(
        F.array_distinct("codes"),
        lambda c: F.struct(c.alias("code"), F.size(F.filter("codes", lambda x: x == c)).alias("count")),
    )
    return per_visit.select("SUBJECT_ID", "split", F.col("visit").cast("int").alias("visit"), F.explode(cells).alias("_c")).select(
        "SUBJECT_ID", "split", "visit", "_c.code", F.col("_c.count").cast("int").alias("count")
    )


def padded_batches(seqs: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batches of consecutive patients per split, longest history first, with padded length."""
    ranked = dense_index(seqs.select("split", "SUBJECT_ID", F.size("visits").alias("length"), "label"),
                         ["split", "SUBJECT_ID"], "_g")
    starts = ranked.groupBy("split").agg(F.min("_g").alias("_start"))  # one row per split
    local = ranked.join(F.broadcast(starts), "split").withColumn(
        "batch", F.floor((F.col("_g") - F.col("_start")) / batch_size).cast("int")
    )
    w = Window.partitionBy("split", "batch")
    return local.select(
        "split",
        "batch",
        (F.row_number().over(w.orderBy(F.col("length").desc(), "SUBJECT_ID")) - 1).cast("int").alias("position"),
        "SUBJECT_ID",
        F.col("length").cast("int").alias("length"),
        F.max("length").over(w).cast("int").alias("padded_length"),
        "label",
    )


def visit_batches(seqs: DataFrame, width: int, binary: bool = True, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The training batches of ``padded_batches`` with each patient's visits x ``width`` matrix.

    A matrix is two lists with an inner list per visit: the visit's distinct codes, ascending, and
    their cells, 1 if ``binary`` and else the number of occurrences. Empty inner lists pad it to the
    batch's longest history.
    """
    codes = F.transform("visits", lambda v: F.array_sort(F.array_distinct(v)))
    if binary:
        cells = F.transform(codes, lambda v: F.transform(v, lambda c: F.lit(1)))
    else:
        cells = F.transform("visits", lambda v: F.transform(
            F.array_sort(F.array_distinct(v)), lambda c: F.size(F.filter(v, lambda x: x == c))))
    padding = F.array_repeat(F.array().cast("array<int>"), F.col("padded_length") - F.col("length"))
    return padded_batches(seqs, batch_size).join(seqs.select("SUBJECT_ID", "visits"), "SUBJECT_ID").select(
        "split", "batch", "position", "SUBJECT_ID", "length", F.lit(width).cast("int").alias("width"),
        F.concat(codes, padding).alias("codes"), F.concat(cells, padding).alias("values"), "label",
    )


def class1_probability(logits: Column) -> Column:
    """Softmax probability of class 1 from two logits, without overflow."""
    d = logits[1] - logits[0]
    return F.when(d >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-d))).otherwise(F.exp(d) / (F.lit(1.0) + F.exp(d)))


def mortality_probabilities(scores: DataFrame) -> DataFrame:
    """(SUBJECT_ID, logits) -> (SUBJECT_ID, MORTALITY): probability of death; id stays on the row."""
    return scores.select("SUBJECT_ID", class1_probability(F.col("logits")).alias("MORTALITY"))
