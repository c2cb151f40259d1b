"""Mix a corpus to target weights of its sources, languages and topics.

Iterative proportional fitting: the token weights of all (source, language, topic) cells
are scaled to the targets of one dimension after the other until all hold together.
A document is then sampled with its cell's probability, ``KEEP`` times its new weight
over its old one. No cell can give more than all its documents, so weights are trimmed
there while raking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import corpus_table
from ledgerflow.operators.work_tables import written

#: For each dimension an exponent on the natural shares (1 keeps them, 0 makes all equal),
#: or wanted weights by value; a value without one keeps its natural share.
TARGETS: dict[str, float | dict[str, float]] = {"source": 0.5, "lang": 0.7, "topic": 0.7}
#: Expected share of all tokens in the sample.
KEEP = 0.5
#: A text belongs to the first topic of which it holds a phrase, in lower case.
TOPICS = {
    "legal": ["licensed under", "copyright", "all rights reserved"],
    "listing": [" | "],
    "contact": ["@", "phone", "555-"],
}
#: Sweeps end when they move no more than this share of all tokens.
TOLERANCE = 1e-3
SWEEPS = 50


def topic_of(text: Column, topics: dict[str, list[str]] = TOPICS) -> Column:
    """The topic of a text; ``general`` if no phrase occurs or the text is null."""
    found = F.lit("general")
    for name, phrases in reversed(topics.items()):
        hit = F.lit(False)
        for phrase in phrases:
            hit = hit | F.contains(F.lower(text), F.lit(phrase))
        found = F.when(hit, name).otherwise(found)
    return found


def raked_cells(cells: DataFrame, targets: dict[str, float | dict[str, float]] = TARGETS, keep: float = KEEP) -> DataFrame:
    """``cells`` (one column for each dimension, and tokens) with the fitted ``weight`` of each cell.

    The weights add up to the tokens, but for what trimmed cells cannot give.
    """
    natural = F.col("tokens").cast("double")
    cells = written(cells.where("tokens > 0").withColumn("weight", natural), "cells")
    total = cells.agg(F.sum(natural)).first()[0]
    columns, wanted = cells.columns, {name: f"__wanted_{name}" for name in targets}
    aimed = cells
    for name, target in targets.items():
        share = F.sum(natural) / F.lit(total)
        if isinstance(target, dict):
            listed = F.create_map(*[F.lit(x) for pair in target.items() for x in pair]) if target else None
            weight = share if listed is None else F.coalesce(F.try_element_at(listed, F.col(name)), share)
        else:
            weight = F.pow(share, F.lit(target))
        weights = written(cells.groupBy(name).agg(weight.alias("wanted")), "targets")
        scale = total / weights.agg(F.sum("wanted")).first()[0] if total else 0.0
        aimed = aimed.join(weights.select(name, (F.col("wanted") * scale).alias(wanted[name])), name)
    cells = written(aimed, "cells")
    for _ in range(SWEEPS if total else 0):
        fitted = cells.withColumn("before", F.col("weight"))
        for name, target in wanted.items():
            scale = F.coalesce(F.try_divide(F.any_value(target), F.sum("weight")), F.lit(0.0))
            # Not a broadcast join: the many small broadcasts of all sweeps would fill the driver.
            factor = fitted.groupBy(name).agg(scale.alias("factor")).hint("shuffle_hash")
            scaled = F.least(F.col("weight") * F.col("factor"), natural / keep)
            # Written each time, as the next dimension reads the cells twice.
            fitted = written(fitted.join(factor, name).withColumn("weight", scaled).drop("factor"), "cells")
        moved = fitted.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0]
        cells = fitted.drop("before")
        if moved <= TOLERANCE * total:
            break
    return cells.select(columns)


def mixed_sample(
    docs: DataFrame,
    targets: dict[str, float | dict[str, float]] = TARGETS,
    keep: float = KEEP,
    seed: int = 11,
) -> DataFrame:
    """The sampled rows of ``docs`` with the columns topic, tokens and probability (replaced if present).

    A missing source or language counts as the value ''. Documents without a word weigh
    nothing and are left out. The draw depends on doc_id and seed alone: repeated rows
    stay or go together, and a new run gives the same sample.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.drop("topic", "tokens", "probability")
    sized = docs.withColumns({"topic": topic_of(text), "tokens": F.regexp_count(text, F.lit(r"\S+"))})
    keys = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in targets}
    cells = sized.groupBy(*[key.alias(name) for name, key in keys.items()]).agg(F.sum("tokens").alias("tokens"))
    raked = raked_cells(cells, targets, keep).select(
        *[F.col(name).alias(f"__{name}") for name in targets],
        (F.lit(keep) * F.col("weight") / F.col("tokens")).alias("probability"),
    )
    same = [key == F.col(f"__{name}") for name, key in keys.items()]
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (
        sized.where("tokens > 0").join(raked, same).where(draw < F.col("probability"))
        .drop(*[f"__{name}" for name in targets])
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled to the default targets, without their texts."""
    return mixed_sample(corpus_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability"
    )
