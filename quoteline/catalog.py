"""Runnable jobs: each takes a SparkSession and the folder holding the extracts.

These are the entry points a scheduler or notebook calls. Each returns a
DataFrame built from the extracts in ``root`` (one Parquet file or folder per
table); nothing is collected to the driver. Parameters that the reports
accept (periods, filters, maps) keep their defaults here; call the plan
functions directly to pass others.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.functions.amounts import DUPLICATE_KEYS_CONF
from quoteline.operators import activity as A
from quoteline.operators import approx as AP
from quoteline.operators import clusters as CL
from quoteline.operators import codes as CD
from quoteline.operators import customers as CU
from quoteline.operators import deals as D
from quoteline.operators import funnel as FN
from quoteline.operators import hierarchy as H
from quoteline.operators import ledger as LG
from quoteline.operators import lifecycle as LC
from quoteline.operators import quotes as Q
from quoteline.operators import risk as RK
from quoteline.plans import checks as CK
from quoteline.plans import diffs as DF
from quoteline.plans import downloads as DW
from quoteline.plans import erasure as ER
from quoteline.plans import ingest as IN
from quoteline.plans import legacy as LG2
from quoteline.plans import loading as LD
from quoteline.plans import masking as MA
from quoteline.plans import mart as MT
from quoteline.plans import nightly as NI
from quoteline.plans import quality as QA
from quoteline.plans import repairs as RP
from quoteline.plans import scheduled as SC
from quoteline.plans import reports as R
from quoteline.plans.headers import DISPLAY_HEADERS
from quoteline.session import output_root
from quoteline.sources.sinks import write_report
from quoteline.sources.tables import CONTRACT_COLUMNS, read_table, sources
from quoteline.streaming import jobs as ST

AS_OF = dt.datetime(2026, 1, 1)


def _src(spark: SparkSession, root: str):
    return sources(spark, root)


def _publish(spark: SparkSession, job: str, root: str, report: DataFrame) -> DataFrame:
    """Write ``report`` once, with its types and row order, make the CSV download from that, and return what was written."""
    folder = _work(spark, "downloads", root)
    typed = os.path.join(folder, f"{job}.parquet")
    report.withColumn("_place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(typed)
    written = spark.read.parquet(typed).orderBy("_place").drop("_place")
    write_report(written, os.path.join(folder, job), fmt="csv", header_names=DISPLAY_HEADERS.get(job))
    return written


# Lifecycle and contracts -------------------------------------------------

def status_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Per consultation: first pending, first completion, last cancellation, log rows."""
    return LC.status_milestones(_src(spark, root).raw("counsel_status_log"))


def contract_deals(spark: SparkSession, root: str) -> DataFrame:
    """Contracts with their deal time."""
    src = _src(spark, root)
    c = LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events())
    return c.select("counsel_id", "user_id", "customer_id", "join_insurer_code", "is_self_family_contract", "pending_at", "deal_at")


def prior_activity_60d(spark: SparkSession, root: str) -> DataFrame:
    """Per contract: the same dealer's other contracts in the 60 days before it."""
    src = _src(spark, root)
    return A.prior_activity(LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()))


def _recognized(src):
    return D.recognized_deals(LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()), src.vehicles())


def recognized_deals(spark: SparkSession, root: str) -> DataFrame:
    """Per contract: recognised live vehicles and premium."""
    return _recognized(_src(spark, root)).select(
        "counsel_id", "user_id", "deal_at", "is_self_family_contract", "recognized_vehicles", "recognized_premium"
    )


def dealer_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer: recognised contracts, self/family contracts, premium, first and last deal."""
    return D.dealer_rollup(_recognized(_src(spark, root)))


def point_balances(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer: ledger balance, points used and points earned."""
    return LG.point_balances(_src(spark, root).ledger())


# Reports ------------------------------------------------------------------

def dealer_report(spark: SparkSession, root: str) -> DataFrame:
    """Dealer list with deal, premium and point measures; also written as a CSV download."""
    return _publish(spark, "dealer_report", root, R.dealer_report(_src(spark, root)))


def contract_report(spark: SparkSession, root: str) -> DataFrame:
    """Judged contract list over the default period, without filters; also written as a CSV download."""
    return _publish(spark, "contract_report", root, R.contract_report(_src(spark, root)))


def contract_rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rule statuses, texts, verdict and reasons per judged vehicle row."""
    return R.contract_rule_checks(_src(spark, root))


def cancellation_report(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation list over the default period; also written as a CSV download."""
    return _publish(spark, "cancellation_report", root, R.cancellation_report(_src(spark, root)))


# Data checks ---------------------------------------------------------------

def card_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Members per business-card status, NULL included."""
    return CK.card_status_counts(_src(spark, root))


def counsel_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Undeleted consultations per current status."""
    return CK.counsel_status_counts(_src(spark, root))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Previous-to-new status transition counts in the log."""
    return CK.status_transitions(_src(spark, root))


def contracts_without_log(spark: SparkSession, root: str) -> DataFrame:
    """Contract-status consultations that have no status-log row."""
    return CK.contracts_without_log(_src(spark, root))


def vehicles_per_contract(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of undeleted vehicles per contract-status consultation."""
    return CK.vehicles_per_contract(_src(spark, root))


def balance_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Members whose stored balance differs from the ledger."""
    return CK.balance_mismatches(_src(spark, root))


def unmapped_codes(spark: SparkSession, root: str) -> DataFrame:
    """Channel and insurer codes the label maps do not know."""
    return CK.unmapped_codes(_src(spark, root))


def code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Whether sample codes exist in the undeleted code table."""
    return CK.code_lookup(_src(spark, root))


def member_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Members per business type, sub-type and role."""
    return CK.member_type_counts(_src(spark, root))


def test_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Members that look like test accounts."""
    return CK.test_accounts(_src(spark, root))


def code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of the codes the verdict rules depend on."""
    return CK.code_profile(_src(spark, root))


def missing_prior_insurer(spark: SparkSession, root: str) -> DataFrame:
    """Live contract vehicles lacking a prior insurer, per registration type."""
    return CK.missing_prior_insurer(_src(spark, root))


def associate_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the associate-member flag."""
    return CK.associate_values(_src(spark, root))


# Downloads, previous generation and differences -------------------------------

def dealer_download(spark: SparkSession, root: str) -> DataFrame:
    """Dealer list as a download, with member grades; written as CSV."""
    return _publish(spark, "dealer_download", root, DW.dealer_download(_src(spark, root)))


def contract_download(spark: SparkSession, root: str) -> DataFrame:
    """Contract download with masked customer data and both managers; written as CSV."""
    return _publish(spark, "contract_download", root, DW.contract_download(_src(spark, root)))


def cancellation_download(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation download with masked customer data and grades; written as CSV."""
    return _publish(spark, "cancellation_download", root, DW.cancellation_download(_src(spark, root)))


def manager_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Per contract with a known dealer: counsel manager versus dealer manager."""
    return DW.manager_mismatches(_src(spark, root))


def legacy_dealer_report(spark: SparkSession, root: str) -> DataFrame:
    """The previous dealer report, faults kept."""
    return LG2.legacy_dealer_report(_src(spark, root))


def legacy_contract_report(spark: SparkSession, root: str) -> DataFrame:
    """The previous all-time contract list, faults kept."""
    return LG2.legacy_contract_report(_src(spark, root))


def legacy_cancellation_report(spark: SparkSession, root: str) -> DataFrame:
    """The previous all-time cancellation list, faults kept."""
    return LG2.legacy_cancellation_report(_src(spark, root))


def report_diff_dealers(spark: SparkSession, root: str) -> DataFrame:
    """Members whose presence or measures differ between report generations."""
    return DF.report_diff_dealers(_src(spark, root))


def report_diff_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract vehicle rows the two list generations disagree on."""
    return DF.report_diff_contracts(_src(spark, root))


# Analytics -----------------------------------------------------------------

def monthly_dealer_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer and deal month: recognised contracts, vehicles, premium, self/family."""
    return D.monthly_dealer_performance(_recognized(_src(spark, root)))


def insurer_switch_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Prior insurer against new insurer over live contract vehicles."""
    src = _src(spark, root)
    return D.insurer_switch_matrix(LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()), src.vehicles())


def channel_monthly_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per creation month and channel: created, quoted, contracted, cancelled."""
    src = _src(spark, root)
    return FN.channel_monthly_funnel(
        src.applications(["counsel_id", "created_at", "channel_path", "counsel_status", "is_deleted"]), src.log_events()
    )


def manager_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per staff manager: consultations, contracts, cancellations, log entries."""
    src = _src(spark, root)
    return FN.manager_workload(
        src.applications(["counsel_id", "counsel_manager_id", "counsel_status", "is_deleted"]), src.status_log(), src.managers()
    )


def dealer_cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer: contracted consultations and how many are now cancelled."""
    src = _src(spark, root)
    return D.dealer_cancellation_rates(
        src.applications(["counsel_id", "user_id", "counsel_status", "is_deleted"]), src.log_events()
    )


def status_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """Per status: time spent before the next logged change."""
    return LC.status_dwell_times(_src(spark, root).status_log())


def status_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each consultation's status as of 2026-01-01, rebuilt from the log."""
    return LC.status_as_of(_src(spark, root).log_events(), AS_OF)


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day and status: consultations in that status at the end of the day."""
    return LC.daily_status_counts(_src(spark, root).log_events())


def ledger_balance_replay(spark: SparkSession, root: str) -> DataFrame:
    """Completed ledger rows whose stored balance disagrees with a replay."""
    return LG.ledger_balance_replay(_src(spark, root).ledger())


def log_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Consultations whose current status differs from their last logged status."""
    src = _src(spark, root)
    return LC.log_status_mismatch(src.applications(["counsel_id", "counsel_status"]), src.log_events())


def point_balance_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each dealer's point balance as of 2026-01-01."""
    return LG.point_balance_as_of(_src(spark, root).ledger(), AS_OF)


def renewal_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Completed contracts expiring within 60 days of 2026-10-01 with no renewal yet."""
    src = _src(spark, root)
    apps = src.applications(["counsel_id", "customer_id", "user_id", "counsel_status", "insurance_end_dt",
                             "join_insurer_code", "renewal_origin_counsel_id", "is_deleted"])
    return D.renewal_candidates(apps, src.vehicles(), dt.date(2026, 10, 1), 60)


def dealer_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per joining-month cohort and month offset: members closing contracts."""
    src = _src(spark, root)
    return D.dealer_cohort_activity(src.users(), LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()))


def active_dealers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month: dealers with contracts, active dealers, first-time dealers."""
    src = _src(spark, root)
    return D.active_dealers_monthly(A.prior_activity(LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events())))


def quote_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per quote request: time to first estimate and number of estimates."""
    src = _src(spark, root)
    return Q.quote_turnaround(src.requests(), src.request_vehicles(), src.estimates())


def best_quote_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Per requested vehicle: the cheapest insurer in its latest estimate."""
    _amount_settings(spark)
    return Q.best_quote_per_vehicle(_src(spark, root).estimates())


def insurer_quote_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per insurer: quoted, cheapest and joined counts over latest estimates."""
    _amount_settings(spark)
    src = _src(spark, root)
    return Q.insurer_quote_win_rate(src.estimates(), src.applications(["counsel_id", "join_insurer_code", "is_deleted"]))


def estimate_insurer_amounts(spark: SparkSession, root: str) -> DataFrame:
    """One row per estimate and insurer with an integer amount; invalid texts are quarantined."""
    _amount_settings(spark)
    estimates = _src(spark, root).estimates()
    Q.invalid_estimates(estimates).write.mode("overwrite").parquet(_work(spark, "estimate_quarantine", root))
    return Q.estimate_insurer_amounts(estimates)


def top_dealers_by_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """Top three dealers by recognised premium per primary affiliation."""
    src = _src(spark, root)
    return D.top_dealers_by_affiliation(src.users(), D.dealer_rollup(_recognized(src)), 3)


def dealer_deal_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer: the longest pause between consecutive contracts."""
    src = _src(spark, root)
    return D.dealer_deal_gaps(LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()))


def dealer_point_flows_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer and month: points earned, used, pending and rejected."""
    return LG.dealer_point_flows_monthly(_src(spark, root).ledger())


def customer_phone_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Normalised phone numbers shared by two or more customers."""
    return CU.customer_phone_duplicates(_src(spark, root).customers())


def mask_customer_pii(spark: SparkSession, root: str) -> DataFrame:
    """Customers with masked names and phone numbers; the masked table is written below the shared folder."""
    path = _work(spark, "masked_customers", root)
    CU.mask_customer_pii(_src(spark, root).customers()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def resolve_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per consultation: channel, status, insurer and use labels valid on 2026-10-01."""
    src = _src(spark, root)
    apps = src.applications(["counsel_id", "channel_path", "counsel_status", "join_insurer_code", "vehicle_usage_code"])
    return CD.resolve_code_labels(apps, src.codes(), dt.date(2026, 10, 1))


def renewal_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each consultation's renewal chain root and depth."""
    return H.renewal_chains(_src(spark, root).applications(["counsel_id", "renewal_origin_counsel_id"]))


def estimate_revision_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each estimate's first revision, revision number and whether it is the newest."""
    return H.estimate_revision_chains(_src(spark, root).estimates())


def code_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Full parent path of every code."""
    return H.code_hierarchy_paths(_src(spark, root).codes())


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped into identities by shared phone numbers."""
    return CL.customer_identity_clusters(_src(spark, root).customers())


def approx_distinct_customers_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per dealer."""
    return AP.approx_distinct_customers_by_dealer(_src(spark, root).applications(["counsel_id", "user_id", "customer_id", "is_deleted"]))


def approx_premium_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate premium quantiles per new insurer."""
    src = _src(spark, root)
    return AP.approx_premium_quantiles(LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()), src.vehicles())


def approx_deal_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hours from consultation to deal per channel."""
    src = _src(spark, root)
    return AP.approx_deal_lag_quantiles(LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()))


def cancellation_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation probability of current contracts from a model fitted on past ones."""
    src = _src(spark, root)
    return RK.cancellation_risk_model(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events(), src.vehicles(), src.users())


def _amount_settings(spark: SparkSession) -> None:
    # Repeated member names in estimate texts must parse, keeping the last value.
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


# Further reports built from the same operators ------------------------------

def verdict_summary_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per deal month and member type: judged vehicle rows by verdict and passed premium."""
    return R.verdict_summary_monthly(_src(spark, root))


def renewal_conversion_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per policy-expiry month and channel: expiring completed contracts, renewed ones and the rate."""
    apps = _src(spark, root).applications(["counsel_id", "counsel_status", "insurance_end_dt", "channel_path",
                                           "renewal_origin_counsel_id", "is_deleted"])
    return D.renewal_conversion_monthly(apps)


def active_dealers_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Dealers with a contract in the 60 days before 2026-01-01, with their count and latest deal."""
    src = _src(spark, root)
    contracts = LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events())
    return A.active_dealers_as_of(contracts, AS_OF)


def dealer_grade_report(spark: SparkSession, root: str) -> DataFrame:
    """The dealer report's members with their grade on 2026-10-01."""
    return R.dealer_grade_report(_src(spark, root))


def center_judgement_list(spark: SparkSession, root: str) -> DataFrame:
    """The judged contract list with the centre's final judgements; also written as a CSV download."""
    return _publish(spark, "center_judgement_list", root, R.center_judgement_list(_src(spark, root)))


def dealer_point_liability_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month end: points owed to dealers and overdrawn by them."""
    return LG.point_liability_monthly(_src(spark, root).ledger())


def cancelled_point_credits(spark: SparkSession, root: str) -> DataFrame:
    """Points credited for consultations that are now cancelled."""
    src = _src(spark, root)
    apps = src.applications(["counsel_id", "counsel_status", "is_deleted"], distinct=False)
    return LG.cancelled_point_credits(src.ledger(), LC.cancelled_consultations(apps, src.log_events(), require_log=False))


def quoted_premium_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per contracted vehicle: the joined insurer's latest quote against the premium."""
    _amount_settings(spark)
    src = _src(spark, root)
    contracts = LC.contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events())
    return Q.quoted_premium_gaps(contracts, src.vehicles(), src.request_vehicles(), src.estimates())


def renewal_conversion_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer: expired contracts and those renewed within 60 days of expiry, as of 2026-10-01."""
    src = _src(spark, root)
    apps = src.applications([*CONTRACT_COLUMNS, "renewal_origin_counsel_id"])
    return D.renewal_conversion_by_dealer(apps, LC.contracts(apps, src.log_events()), dt.date(2026, 10, 1))


def closed_month_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Per deal month: contracts and premium at the month's close, and what has changed since."""
    src = _src(spark, root)
    apps = src.applications(["counsel_id", "counsel_status", "join_completed_at", "is_deleted"], distinct=False)
    return D.closed_month_restatement(apps, src.log_events(), src.vehicles())


# Loading, writing and streaming jobs --------------------------------------
# These write below the session's shared checkpoint folder, in a folder
# derived from the input folder (and the session's ``quoteline.run.id`` when
# set), so running a job again on the same input resumes or replaces its own
# earlier output.

RUN_ID_CONF = "quoteline.run.id"

# Layout version of the written tables and stream checkpoints; a new layout
# starts new folders instead of resuming state written in an older one.
LAYOUT_VERSION = "layout-3"


def output_folder(spark: SparkSession, job: str, root: str) -> str:
    """Where the jobs keep the output named ``job`` for the extracts in ``root``."""
    key = os.path.abspath(root) + "|" + (spark.conf.get(RUN_ID_CONF, "") or "")
    return os.path.join(output_root(spark), "quoteline", LAYOUT_VERSION, job, hashlib.sha1(key.encode("utf-8")).hexdigest()[:16])


_work = output_folder


def conform_sources(spark: SparkSession, root: str) -> DataFrame:
    """Write conformed, de-duplicated copies of the twelve extracts; rows read and written."""
    return IN.conform_sources(spark, root, _work(spark, "conformed", root))


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the extracts as a delivery into the current copies of all source tables; rows and high-water mark of each."""
    return LD.load_delivery(spark, root, _work(spark, "warehouse", root))


def incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the change feed into the consultation table; the merged table."""
    return _loaded(spark, root, "consultations", "counsel_application", "counsel_application_changes")


def append_status_log(spark: SparkSession, root: str) -> DataFrame:
    """Append the delivered status log to the insert-only history; the history."""
    return _loaded(spark, root, "status_log_history", "counsel_status_log")


def _loaded(spark: SparkSession, root: str, job: str, *feeds: str) -> DataFrame:
    warehouse = _work(spark, job, root)
    LD.load_table(spark, warehouse, feeds[0], *[read_table(spark, root, feed) for feed in feeds])
    return LD.current_copy(spark, warehouse, feeds[0])


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed, publish the three reports together, and list the members whose figures moved."""
    return NI.nightly_refresh(_src(spark, root), _work(spark, "nightly_warehouse", root), _work(spark, "nightly_reports", root))


def masked_export(spark: SparkSession, root: str) -> DataFrame:
    """Write masked copies of the tables with personal data; rows and masked values of each masked column."""
    return MA.masked_export(_src(spark, root), _work(spark, "masked_export", root))


def consultation_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the analysts' table, one wide row for each consultation, and return it."""
    return _written(spark, "consultation_mart", root, MT.consultation_mart(_src(spark, root)))


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables without deleted customers' personal data; the changed rows."""
    return ER.erase_deleted_customers(_src(spark, root), _work(spark, "erased", root))


def source_repair_list(spark: SparkSession, root: str) -> DataFrame:
    """Write the list of source rows that break a declared rule, and return it."""
    return _written(spark, "source_repair_list", root, RP.source_repair_list(_src(spark, root)))


def _written(spark: SparkSession, job: str, root: str, rows: DataFrame) -> DataFrame:
    path = _work(spark, job, root)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL keys, unknown codes and orphaned references; the report is written below the shared folder."""
    return _written(spark, "integrity_report", root, QA.integrity_report(_src(spark, root)))


def scheduled_report_run(spark: SparkSession, root: str, run_date: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Write the three reports for the month before ``run_date``; rows per report."""
    return SC.scheduled_report_run(spark, _src(spark, root), run_date, _work(spark, "reports", root))


def stream_status_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Status milestones kept current from the status log read as a stream."""
    return ST.stream_status_milestones(spark, root, _work(spark, "stream_status_milestones", root))


def stream_point_balances(spark: SparkSession, root: str) -> DataFrame:
    """Dealer point balances kept current from the ledger read as a stream."""
    return ST.stream_point_balances(spark, root, _work(spark, "stream_point_balances", root))


def stream_daily_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """New consultations per day and channel from a stream of consultations."""
    return ST.stream_daily_channel_counts(spark, root, _work(spark, "stream_daily_channel_counts", root))


def stream_change_merge(spark: SparkSession, root: str) -> DataFrame:
    """The consultation table kept current from the change feed read as a stream."""
    start = read_table(spark, root, "counsel_application")
    merged = ST.stream_change_merge(spark, start, root, _work(spark, "stream_change_merge", root))
    return merged.select(
        "counsel_id", "counsel_status", "user_id", "join_insurer_code", "join_completed_at", "is_deleted", "updated_at", "created_at"
    )


