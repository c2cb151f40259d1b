"""Allow or block web pages by their address.

Listed rules decide first. Every other address is split into words: a unigram Viterbi
search cuts names such as ``cheapwatches`` into the most likely words, by the word
frequencies of the pages' own text. The frequencies of all words stay a table; each name
is joined to those of the words it could hold. A multinomial naive Bayes model then weighs these
words. It learns from all addresses: blocked are those that a rule blocks or, where no
rule fits, that hold a word of ``BLOCKED_WORDS``; so it also finds the company such
words keep.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.hot_keys import join_by_frequency
from ledgerflow.llm.tables import corpus_table
from ledgerflow.operators.work_tables import written

#: Host, beginning of the path, verdict. The longest fitting rule wins.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Words that mark an address as an example of blocked ones when the model learns.
BLOCKED_WORDS = ["ads", "adult", "betting", "casino", "escort", "malware", "phishing", "porn", "spam", "torrent", "xxx"]
#: Letters of the longest word that is found inside a longer name. A name that is a word itself may be longer.
LONGEST_WORD = 24
#: A run of letters, or a number.
_PARTS = r"[^\W\d_]+|\d+"
_GATHERED = 300_000


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(rules: list[tuple[str, str, str]], result) -> Column:
    host, path = F.col("host"), F.col("path")
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):  # later ones, the longer, go first
        fits = ((host == rule[0]) | F.endswith(host, F.lit("." + rule[0]))) & F.startswith(path, F.lit(rule[1]))
        found = F.when(fits, F.lit(result(rule))).otherwise(found)
    return found


def cut(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The words that make up ``name`` with the highest product of frequencies.

    ``counts`` holds the known words among the parts of the name, ``total`` is the number of all words.
    """
    # Ten unknown words in all, and ten times less likely with each letter.
    unknown, letter = log(10 / total), log(10)
    known = {word: log(n / total) for word, n in counts.items()}
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(0, end - LONGEST_WORD), end)
        best.append(max((best[i][0] + known.get(name[i:end], unknown - (end - i) * letter), i) for i in starts))
    if name in known and known[name] >= best[-1][0]:
        return [name]
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n) for all words of the text between the tags of all pages."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for html in batch.column(0):
                found.update(re.findall(r"[^\W\d_]+", re.sub(r"<[^>]*>", " ", html.as_py() or "").lower()))
                if len(found) > _GATHERED:
                    yield pa.record_batch([list(found), list(found.values())], ["word", "n"])
                    found.clear()
        if found:
            yield pa.record_batch([list(found), list(found.values())], ["word", "n"])

    return pages.select("html").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each name with all words that it could hold."""
    for batch in batches:
        for name in batch.column(0).to_pylist():
            ends = range(1, len(name) + 1)
            found = {name} | {name[i:end] for end in ends for i in range(max(0, end - LONGEST_WORD), end)}
            yield pa.record_batch([pa.array([name] * len(found)), pa.array(list(found))], ["name", "word"])


def segmented(names: DataFrame, words: DataFrame) -> DataFrame:
    """(name, words) for every distinct ``name``, by the counts ``n`` of all ``words``.

    The words of ``BLOCKED_WORDS`` are known even if no page has them.
    """
    listed = names.sparkSession.createDataFrame([(word, 1) for word in BLOCKED_WORDS], "word string, n long")
    words = written(words.union(listed).groupBy("word").agg(F.sum("n").alias("n")), "page-words")
    total = words.agg(F.sum("n")).first()[0]
    pieces = written(names.select("name").mapInArrow(_pieces, "name string, word string"), "name-pieces")
    known = written(pieces.groupBy("word").agg(F.count("*").alias("rows")).join(words, "word"), "known-pieces")
    found = join_by_frequency(pieces, known, "word", "rows").where("n is not null")
    found = found.groupBy("name").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))

    def cut_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            own = [cut(name, dict(zip(words or [], counts or [])), total) for name, words, counts in rows]
            yield pa.record_batch([batch.column(0), pa.array(own, pa.list_(pa.string()))], ["name", "words"])

    return names.select("name").join(found, "name", "left").mapInArrow(cut_names, "name string, words array<string>")


def address_words(addresses: DataFrame, words: DataFrame) -> DataFrame:
    """(id, word) for every word of the host and path of each ``id``; any number is the word 0."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("id", "host", "path")))
            found = [(i, "0" if part.isdigit() else part) for i, *own in rows for side in own for part in re.findall(_PARTS, side.lower())]
            ids, names = zip(*found) if found else ((), ())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(names, pa.string())], ["id", "name"])

    found = written(addresses.select("id", "host", "path").mapInArrow(parts, "id long, name string"), "address-parts")
    names = written(found.groupBy("name").agg(F.count("*").alias("rows")), "names")
    cuts = segmented(names.where("name != '0'"), words).join(names, "name")
    numbers = found.where("name = '0'").select("id", F.col("name").alias("word"))
    named = join_by_frequency(found.where("name != '0'"), written(cuts, "name-words"), "name", "rows")
    return named.select("id", F.explode("words").alias("word")).union(numbers)


def judged_addresses(addresses: DataFrame, words: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(host, path, rule, verdict) for distinct addresses (host, path and their number ``n``).

    ``words`` are the word counts that names are cut by. An address that nothing speaks for
    or against is allowed.
    """
    ruled = addresses.withColumns({"rule": _by_rule(rules, lambda r: r[0] + r[1]), "verdict": _by_rule(rules, lambda r: r[2])})
    ruled = written(ruled.withColumn("id", F.monotonically_increasing_id()), "addresses")
    held = written(address_words(ruled, words), "address-words")
    marked = held.where(F.col("word").isin(BLOCKED_WORDS)).select("id", F.lit("block").alias("marked")).distinct()
    example = F.coalesce("verdict", "marked", F.lit("allow"))
    known = written(ruled.join(marked, "id", "left").select("id", "n", example.alias("example")), "examples")
    allowed, blocked = (F.sum(F.when(F.col("example") == kind, F.col("n")).otherwise(0)) for kind in ("allow", "block"))
    prior = known.agg(allowed, blocked).first()
    counts = held.join(known, "id").groupBy("word")
    counts = written(counts.agg(allowed.alias("allowed"), blocked.alias("blocked"), F.count("*").alias("rows")), "words")
    size, all_allowed, all_blocked = counts.agg(F.count("*"), F.sum("allowed"), F.sum("blocked")).first()
    odds = [log(((a or 0) + b) / ((c or 0) + b)) for a, c, b in ((*prior, 1), (all_allowed, all_blocked, size + 1))]
    weight = F.log((F.col("allowed") + 1) / (F.col("blocked") + 1)) - odds[1]
    scores = join_by_frequency(held, counts.select("word", weight.alias("weight"), "rows"), "word", "rows")
    scores = scores.groupBy("id").agg(F.sum("weight").alias("score"))
    by_words = F.when(F.coalesce("score", F.lit(0.0)) + odds[0] >= 0, "allow").otherwise("block")
    return ruled.join(scores, "id", "left").select("host", "path", "rule", F.coalesce("verdict", by_words).alias("verdict"))


def judged_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``, repeated rows included.

    Null addresses and those without :// have an empty host and path.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    addresses = urls.groupBy("host", "path").agg(F.count("*").alias("n"))
    judged = judged_addresses(addresses, word_counts(pages), rules)
    return urls.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its address."""
    return judged_pages(corpus_table(spark, folder, "pages"))
