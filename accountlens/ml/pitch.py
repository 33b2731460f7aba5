"""Generate the recommendation type and sales rationale for scored account-product pairs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.functions.columns import recode
from accountlens.functions.text import format_dollars, format_template_null_safe

CAPACITY_UTILIZATION_THRESHOLD = 0.8

RATIONALE_TEMPLATE = (
    "{product_name} ({family}) is {confidence}% likely to sell, judged mainly by {factors}. "
    "{pitch} It lists at {price}."
)
PITCHES = {
    "cross-sell": "It would bring a new product family to the account.",
    "capacity": "It would add capacity where the account is near its limits.",
    "upsell": "It would be an upgrade within a family the account already owns.",
}
FEATURE_DESCRIPTIONS = {
    "products_owned": "the number of products owned",
    "appliance_count": "the appliances owned",
    "cloud_count": "the cloud products owned",
    "proxy_count": "the proxy products owned",
    "ai_count": "the AI products owned",
    "total_spend": "spending so far",
    "avg_http_lb": "load balancers in use",
    "avg_waf": "firewall rules in use",
    "avg_bot_txn": "bot checks per day",
    "avg_endpoints": "endpoints in use",
    "avg_dns_zones": "DNS zones in use",
    "case_count": "cases filed lately",
    "high_cases": "severe cases filed lately",
    "max_utilization": "how much of the entitlement is used",
    "min_months_left": "the time left to renewal",
    "list_price": "the product's price",
    "popularity": "how widely the product is owned",
    "owns_same_family": "owning others of its family",
    "co_purchase_score": "what similar owners bought",
    "dominant_signal": "the account's main use",
    "family": "the product's family",
    "line_type": "the way the product is sold",
}
CATEGORY_DESCRIPTION_TEMPLATES = {
    "signal_": "whether {} is the account's main use",
    "family_": "whether the product is of the {} family",
    "line_type_": "whether the product is sold as {}",
}


def recommendation_type() -> Column:
    """Return ``cross-sell`` for a new family, ``capacity`` at high utilisation, else ``upsell``."""
    return (
        F.when(F.col("owns_same_family") == 0, "cross-sell")
        .when(F.col("max_utilization") > CAPACITY_UTILIZATION_THRESHOLD, "capacity")
        .otherwise("upsell")
    )


def describe_factors(top_features: Sequence[str]) -> Column:
    """Return a ``factors`` column with readable descriptions of the model's top features."""
    return F.lit(", ".join(map(_describe_feature, top_features))).alias("factors")


def rationale() -> Column:
    """Build the text explaining why a product is recommended, using the ``factors`` column."""
    return format_template_null_safe(
        RATIONALE_TEMPLATE,
        confidence=F.bround(F.col("confidence_score") * 100).cast("int"),
        pitch=recode("recommendation_type", PITCHES),
        price=format_dollars("list_price"),
    )


def _describe_feature(feature: str) -> str:
    for prefix, template in CATEGORY_DESCRIPTION_TEMPLATES.items():
        if feature.startswith(prefix):
            return template.format(feature.removeprefix(prefix))
    return FEATURE_DESCRIPTIONS[feature]
