"""Sales employee records and account team assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.columns import case_when, recode
from accountlens.functions.numbers import percent
from accountlens.functions.text import format_template, hash_bucket, format_serial_code
from accountlens.operators.accounts import with_staff_names
from accountlens.operators.ranking import number_rows
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

WORKERS = "workers"
ACCOUNT_TEAMS = "account_teams"
TEAM_COVERAGE = "team_coverage"

TEAMS_PER_REGION = {"West": 3, "Mountain": 1, "Central": 3, "East": 3}
TIME_ZONES = {
    "West": "Pacific",
    "Mountain": "Mountain",
    "Central": "Central",
    "East": "Eastern",
}
TEAM_ROLES = ("ae", "se", "sdr")

# Job family, job level and cost center, keyed by role name prefix.
JOB_COLUMNS = ("job_family", "job_level", "cost_center")
JOBS_BY_ROLE = {
    "AE": ["Sales", "IC3", "Sales - Americas"],
    "SE": ["Pre-Sales Engineering", "IC3", "SE - Americas"],
    "SDR": ["Sales Development", "IC2", "Inside Sales - Americas"],
}
DEFAULT_JOB = ["Sales Operations", "IC2", "Inside Sales - Americas"]


def workers(tables: Tables) -> DataFrame:
    """Return one row per sales user, with an employee ID and role-based job attributes."""
    job_attributes = case_when(
        (
            (F.col("role_name").startswith(prefix), F.lit(job))
            for prefix, job in JOBS_BY_ROLE.items()
        ),
        default=F.lit(DEFAULT_JOB),
    )
    return number_rows(tables.sales_users, "user_id", name="number").select(
        F.md5("user_id").alias("worker_key"),
        format_serial_code("EMP-", "number", 5).alias("employee_id"),
        "user_id",
        "full_name",
        "email",
        "role_name",
        *(job_attributes[index].alias(name) for index, name in enumerate(JOB_COLUMNS)),
    )


def account_teams(tables: Tables) -> DataFrame:
    """Assign each account to a team in its region by hashing the account ID.

    Accounts are dropped if their region is unknown or their team is missing a member.
    """
    team_number = case_when(
        (
            F.col("region") == region,
            hash_bucket(format_template("{account_id}team"), num_teams) + 1,
        )
        for region, num_teams in TEAMS_PER_REGION.items()
    )
    team_code = format_template(
        "{initial}{number}", initial=F.substring("region", 1, 1), number=team_number
    )
    member_id_columns = {
        f"{role}_user_id": format_template("USR-{team_code}-" + role.upper())
        for role in TEAM_ROLES
    }
    assigned_df = tables.accounts.select(
        "account_id", "region", team_code.alias("team_code")
    )
    return with_staff_names(
        assigned_df.withColumns(member_id_columns), tables, *TEAM_ROLES, how="inner"
    ).select(
        "account_id",
        "team_code",
        *(f"{role}_name" for role in TEAM_ROLES),
        format_template("{region} Territory {team_code}").alias("territory"),
        format_template("{region} District").alias("district"),
        recode("region", TIME_ZONES).alias("time_zone"),
    )


def team_coverage(teams_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Count accounts per team and add the overall count and percentage of assigned accounts."""
    covered_count = teams_df.agg(F.count("*")).scalar()
    total_count = accounts_df.agg(F.count("*")).scalar()
    return (
        teams_df.groupBy("team_code", "ae_name", "se_name")
        .agg(F.count("*").alias("accounts"))
        .withColumns(
            {
                "covered_accounts": covered_count,
                "coverage_pct": percent(covered_count, total_count),
            }
        )
    )


def account_team_assignment(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reassign all accounts to sales teams, evenly and deterministically.

    Writes and returns ``account_teams``, and also writes the ``team_coverage`` report.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    teams_df = store.replace(ACCOUNT_TEAMS, account_teams(tables))
    store.replace(TEAM_COVERAGE, team_coverage(teams_df, tables.accounts))
    return teams_df
