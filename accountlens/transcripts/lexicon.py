"""Synonyms for common sales call topics.

Associations learned from the calls only cover words that appear in them. Questions that use other
words need a lexicon: a table of ``topic`` and ``word``. This default is a starting point for teams
to extend or replace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.sources.literals import create_literal_df

TOPIC_WORDS = {
    "competition": "competitor competition competing rival alternative vendor supplier incumbent",
    "money": "budget money cash spending funding funds afford financial finance fiscal capex opex",
    "price": "cost costly price pricey expensive cheap cheaper discount overpriced",
    "constraint": "constraint limit tight frozen freeze shortage squeeze",
    "purchasing": "procurement purchasing buying invoice billing tender",
    "contract": "contract renewal renew subscription agreement expiry",
    "leaving": "churn cancel cancellation terminate quit defect",
    "reorganisation": "restructuring reorg reorganization reorganisation reshuffle shakeup",
    "takeover": "merger merge acquisition acquired takeover buyout divestiture",
    "job cuts": "layoffs redundancies downsizing dismissals fired sacked",
    "growth": "growth growing expansion expand hiring",
    "modernisation": "migration modernization modernisation modernize modernise replatforming",
    "containers": "containers containerized containerised docker microservices",
    "satisfaction": "delighted happy pleased satisfied impressed praise love enjoy thrilled glad",
    "reliability": "reliable stable dependable robust trustworthy",
    "discontent": "frustrated unhappy angry upset annoyed complaint complain dissatisfied "
    "disappointed",
    "outage": "outage downtime incident disruption offline unavailable crash failure blackout",
    "slowness": "latency slow slowness sluggish lag delay timeout",
    "defect": "bug glitch faulty broken regression",
    "attack": "security attack breach hack threat intrusion malware ransomware phishing",
    "regulation": "compliance audit regulation regulator",
    "training": "workshop training seminar tutorial",
    "trial": "tried trial pilot evaluation demo",
}

# Domain-specific stop words: common in questions about calls, but not indicative of a topic.
QUERY_STOP_WORDS = """
    account anybody anyone business call client companies company customer firm mention organisation
    organization people say says somebody someone talk thing us use uses using want whose
"""


def default_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in lexicon, with one row per ``topic`` and ``word``."""
    records = (
        {"topic": topic, "words": words.split()} for topic, words in TOPIC_WORDS.items()
    )
    topics = create_literal_df(spark, records, "topic string, words array<string>")
    return topics.select("topic", F.explode("words").alias("word"))
