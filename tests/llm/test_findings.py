"""Test that findings are joined to their documents regardless of Bloom filter saturation."""

import pytest
from pyspark.sql import functions as F

from accountlens.llm.corpus import document_key
from accountlens.llm.findings import split_by_findings
from accountlens.operators import bloom


@pytest.mark.parametrize("block_bits", [1, 3, 19])
def test_split_returns_each_document_once(make_docs, monkeypatch, block_bits):
    monkeypatch.setattr(bloom, "BLOCK_BITS", block_bits)
    docs_df = make_docs([(n, None) for n in range(1000)])
    findings_df = docs_df.where("doc_id < 200").select(
        document_key().alias("doc"), F.lit(1).alias("mark")
    )
    unmatched_df, joined_df = split_by_findings(docs_df, findings_df)
    assert unmatched_df.count() + joined_df.count() == 1000
    assert joined_df.where("mark = 1 AND row.doc_id < 200").count() == 200
