"""Daily proactive support pipeline: process new telemetry and populate the outboxes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.concurrency import run_steps_concurrently
from accountlens.config import DEFAULT_AS_OF
from accountlens.functions.text import format_template_null_safe
from accountlens.operators.accounts import with_account
from accountlens.operators.joins import join_null_safe, lookup_join
from accountlens.operators.unions import labelled_union
from accountlens.reports.access import TEAM_ROLES
from accountlens.reports.alerts import alert_feedback_rates, signal_threshold_tuning
from accountlens.sources.scratch import materialize, releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder, Tables
from accountlens.streaming.telemetry import stream_signal_detections
from accountlens.sync.crm import crm_case_comments, crm_proactive_cases

NOTIFICATION_OUTBOX = "notification_outbox"
FEEDBACK_RATES = "alert_feedback_rates"
THRESHOLD_BACK_TEST = "signal_threshold_tuning"

MESSAGE_TEMPLATE = (
    "Account {account_id} has shown an elevated {signal} signal since {detected_on}."
)

_DETECTION_KEYS = ["account_id", "detected_on", "signal"]
_OUTBOX_SCHEMA = """
    account_id bigint, detected_on date, user_id string, signal string, email string,
    account_name string, crm_action string, message string, run bigint
"""


@releases_scratch
def proactive_support_run(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Record new detections, queue CRM updates and notifications, and refresh feedback metrics.

    Updates ``signal_changes`` and writes the CRM proactive case and comment outboxes,
    ``alert_feedback_rates`` and ``signal_threshold_tuning``. Each account team member with an email
    address gets one message per detection in ``notification_outbox``; a detection with no
    recipients gets one row with a null recipient. ``crm_action`` says what was queued for the CRM.

    Each run adds only messages that are not already queued, in its own ``run`` partition, so it is
    safe to retry after a failure. Returns the messages for all detections not since retracted.
    """
    tables = Tables.in_folder(spark, source)
    store = TableStore(spark, target)
    backtest = signal_threshold_tuning(spark, tables, as_of=as_of)
    detections, new_cases, comments, *_ = run_steps_concurrently(
        spark,
        lambda: stream_signal_detections(spark, source, store.folder).select(
            _DETECTION_KEYS
        ),
        lambda: crm_proactive_cases(spark, tables, store.folder, as_of=as_of),
        lambda: crm_case_comments(spark, tables, store.folder, as_of=as_of),
        lambda: store.replace(FEEDBACK_RATES, alert_feedback_rates(spark, tables)),
        lambda: store.replace(THRESHOLD_BACK_TEST, backtest),
    )
    records_by_action = {"case": new_cases, "comment": comments.where("in_crm")}
    crm_actions = labelled_union("crm_action", records_by_action).select(
        "account_id", "signal", "crm_action"
    )
    account_messages = with_account(detections, tables, "account_name").withColumn(
        "message", format_template_null_safe(MESSAGE_TEMPLATE)
    )
    recipient_messages = lookup_join(
        account_messages, _account_team_recipients(tables), "account_id"
    )
    messages = lookup_join(
        recipient_messages, crm_actions.distinct(), ["account_id", "signal"]
    )
    outbox = _enqueue_notifications(store, messages.fillna({"crm_action": "none"}))
    return (
        outbox.join(detections, _DETECTION_KEYS, "semi")
        .select(*outbox.columns)
        .drop("run")
    )


def _account_team_recipients(tables: Tables) -> DataFrame:
    """Return account_id, user_id and email for each distinct team member with an email address."""
    member_ids = F.array_distinct(
        F.array(*(f"{role.lower()}_user_id" for role in TEAM_ROLES))
    )
    team_members = tables.accounts.select(
        "account_id", F.explode(member_ids).alias("user_id")
    )
    users_with_email = tables.sales_users.select("user_id", "email").dropna()
    return materialize(lookup_join(team_members, users_with_email, "user_id", "inner"))


def _enqueue_notifications(store: TableStore, messages: DataFrame) -> DataFrame:
    queued_messages = store.read(NOTIFICATION_OUTBOX, _OUTBOX_SCHEMA)
    run_id = (queued_messages.agg(F.max("run")).first()[0] or 0) + 1
    new_messages = materialize(
        join_null_safe(messages, queued_messages, [*_DETECTION_KEYS, "user_id"], "anti")
    )
    store.replace_partitions(
        NOTIFICATION_OUTBOX, new_messages.withColumn("run", F.lit(run_id)), ["run"]
    )
    return store.read(NOTIFICATION_OUTBOX, _OUTBOX_SCHEMA)
