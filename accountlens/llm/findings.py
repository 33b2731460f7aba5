"""Join sparse per-document findings back to the corpus without shuffling every document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.corpus import document_key
from accountlens.operators.bloom import definite_non_matches, might_match
from accountlens.operators.joins import lookup_join


def split_by_findings(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents with a Bloom filter and left-join the possible matches to ``findings``.

    ``findings`` is a materialized table with one row per ``doc`` key, for a small subset of
    documents. Returns the definite non-matches unchanged, and the remaining documents as ``doc``,
    ``row`` (a struct of the original columns) and the finding columns, which are null if unmatched.
    """
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    unmatched = definite_non_matches(keyed_docs, findings, ["doc"]).select("row.*")
    return unmatched, lookup_join(
        might_match(keyed_docs, findings, ["doc"]), findings, "doc"
    )
