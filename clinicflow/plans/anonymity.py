"""How identifiable patients still are in the masked billing data, and billing figures that are safe to share.

A birth year, an insurer and a diagnosis can single out a patient whose name
is masked. A combination is safe if at least ``k`` patients share it. Steps
coarsen a combination: 0 as stored, 1 the diagnosis before its first ``.``,
2 the birth decade, 3 the diagnosis group (first character), 4 no insurer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.checkpoints import saved

MIN_PATIENTS = 5
STEPS = range(5)


def coarsened(step: int) -> Column:
    """The combination of a line's ``birth_year``, ``insurer_ik`` and ``diagnosis`` at a step; NULL is a value."""
    year, insurer, diagnosis = F.col("birth_year"), F.col("insurer_ik"), F.col("diagnosis")
    if step >= 1:
        diagnosis = F.substring_index(diagnosis, ".", 1)
    if step >= 2:
        year = year - F.pmod(year, F.lit(10))
    if step >= 3:
        diagnosis = F.left(diagnosis, F.lit(1))
    if step >= 4:
        insurer = F.lit(None).cast("string")
    return F.struct(year.alias("birth_year"), insurer.alias("insurer_ik"), diagnosis.alias("diagnosis"))


def _patients_billed(lines: DataFrame) -> DataFrame:
    """Lines and gross value per patient and combination; a line exported more than once counts once."""
    patient = F.struct("patient_name", "patient_year_of_birth").alias("patient")
    combination = [F.col("patient_year_of_birth").alias("birth_year"), F.col("ik_number").alias("insurer_ik"), "diagnosis"]
    once = lines.dropDuplicates(["invoice_line_item_id"])
    return once.groupBy(patient, *combination).agg(F.count(F.lit(1)).alias("lines"), F.sum("total_gross").alias("gross"))


def reidentification_risk(lines: DataFrame, k: int = MIN_PATIENTS) -> DataFrame:
    """Combinations that fewer than ``k`` patients share, and the first step at which ``k`` do."""
    billed = saved(_patients_billed(lines))
    grouped = billed.groupBy("birth_year", "insurer_ik", "diagnosis").agg(F.count_distinct("patient").alias("patients"), F.sum("lines").alias("lines"))
    rare = saved(grouped.where(F.col("patients") < k))
    # a patient counts once for each coarser combination, however many finer ones it covers
    levels = F.array(*[F.struct(F.lit(step).alias("step"), coarsened(step).alias("shared")) for step in STEPS])
    safe = (
        billed.select("patient", F.explode(levels).alias("level"))
        .groupBy("level")
        .agg(F.count_distinct("patient").alias("sharing"))
        .where(F.col("sharing") >= k)
        .select("level")
    )
    exits = rare.select("birth_year", "insurer_ik", "diagnosis", F.explode(levels).alias("level")).join(safe, "level")
    first = exits.groupBy(coarsened(0).alias("combination")).agg(F.min("level.step").alias("safe_step"))
    return rare.withColumn("combination", coarsened(0)).join(first, "combination", "left").drop("combination")


def anonymous_billing(lines: DataFrame, k: int = MIN_PATIENTS) -> tuple[DataFrame, DataFrame]:
    """Billing figures in which at least ``k`` patients share every row, and how many lines were left out.

    At each step, the combinations that enough of the patients not yet placed
    share become rows; what is left goes on to the next step.
    """
    left, placed = saved(_patients_billed(lines)), []
    for step in STEPS:
        grouped = left.groupBy(coarsened(step).alias("shared")).agg(
            F.count_distinct("patient").alias("patients"), F.sum("lines").alias("lines"), F.sum("gross").cast("decimal(20,4)").alias("total_gross")
        )
        enough = saved(grouped.where(F.col("patients") >= k))
        placed.append(enough.select(F.lit(step).alias("step"), "shared.*", "patients", "lines", "total_gross"))
        left = saved(left.withColumn("shared", coarsened(step)).join(enough.select("shared"), "shared", "left_anti").drop("shared"))
    return reduce(DataFrame.unionByName, placed), left.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines_left_out"))
