"""Licences in documents, found by the digests of their canonical texts.

A text is made canonical by rules: copyright lines go, case, punctuation and white
space don't count, and equivalent spellings become one. Equal digests then mean the
same licence, so a hash join with the digests of all known texts finds it. Each
document is looked up as a whole, and each of its lines as a text of its own,
because most pages carry a licence as a one-line notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.licence_texts import KNOWN_LICENCES
from tidemark.llm.tables import load

#: Up to this many known texts are sent to all executors; more are joined by a shuffle.
BROADCAST_TEXTS = 100_000
#: A line that states whose copyright it is, and nothing else.
_COPYRIGHT_LINE = r"^\W*+(?:copyright|\(c\)|©).*+"
#: Spellings that mean the same in licences, after case and punctuation are gone.
_SPELLINGS = (
    ("licence", "license"),
    ("copyrightowner", "copyrightholder"),
    ("noncommercial", "nc"),
    ("https", "http"),
)


def canonical_lines(text: Column) -> Column:
    """A text's lines as its licence digest sees them; the digest is that of all of them joined."""

    def canonical(line: Column) -> Column:
        line = F.regexp_replace(F.lower(line), _COPYRIGHT_LINE, "")
        line = F.regexp_replace(line, r"[^\p{L}\p{N}]++", "")
        for spelling, usual in _SPELLINGS:
            line = F.replace(line, F.lit(spelling), F.lit(usual))
        return line

    return F.transform(F.split(text, "\n"), canonical)


def known_digests(licences: DataFrame) -> DataFrame:
    """``(digest, licence)`` of known texts ``(licence, text)``; the first licence by name if texts are equal."""
    texts = licences.select(F.array_join(canonical_lines(F.col("text")), "").alias("text"), "licence").filter("text != ''")
    return texts.groupBy(F.md5("text").alias("digest")).agg(F.min("licence").alias("licence"))


def licence_notices(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each licence found: ``(id_col, line, licence)``.

    ``line`` is the line's number from 1, or 0 if the licence is the whole text (a text
    of one line is returned as a whole only). Null and empty texts match nothing;
    null and repeated ids are returned as they are. Other columns are ignored.
    """

    def digests(lines: Column) -> Column:
        whole = F.array(F.md5(F.array_join(lines, "")))
        return F.when(F.size(lines) > 1, F.concat(whole, F.transform(lines, F.md5))).otherwise(whole)

    found = F.transform(F.array(canonical_lines(F.col(text_col))), digests)[0]
    texts = docs.select(id_col, F.posexplode(found).alias("line", "digest"))
    known = known_digests(licences)
    few = known.limit(BROADCAST_TEXTS + 1).count() <= BROADCAST_TEXTS
    return texts.join(F.broadcast(known) if few else known, "digest").select(id_col, "line", "licence")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in all documents."""
    known = spark.createDataFrame(KNOWN_LICENCES, "licence string, text string")
    return licence_notices(load(spark, folder, "documents"), known)
