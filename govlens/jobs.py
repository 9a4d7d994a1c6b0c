"""Ready-to-run jobs: each takes a session and the folder of exported relations.

``job(spark, data_dir)`` reads the relations it needs from ``data_dir`` and
returns the result as a lazy DataFrame with its standard parameters. These
are the entry points a scheduler or notebook calls; the operators they use
take DataFrames and explicit parameters for other uses.

``EXPORT_AS_OF`` is the instant the exported views were taken; audits that
look back in time measure from it. Pass another instant to the operators
for other exports.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .operators import (access, catalog, classify, descriptions, findings, grants, lineage, masking,
                        models, pii, policies, quality, remediation, scoring, stewardship, subjects, tags)
from .plans import audit, classify_tags, remediate, scan
from .functions.graph import stored
from .session import scratch_path
from .sources import harvest, metadata
from .sources.tables import (GOVERNANCE_RELATIONS, Relations, read_relation, relation_path,
                             stream_source)

EXPORT_AS_OF = datetime(2026, 12, 1)


def _r(spark: SparkSession, data_dir: str) -> Relations:
    return Relations(spark, data_dir)


# Catalog -------------------------------------------------------------------

def list_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases, schemas and tables holding at least one live table."""
    return catalog.list_namespaces(_r(spark, data_dir).catalog_tables)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live base tables and views with size, last change and comment."""
    return catalog.table_inventory(_r(spark, data_dir).catalog_tables).orderBy(
        "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "TABLE_ID")


def search_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live tables whose name, schema or comment contains 'customer'."""
    return catalog.search_objects(_r(spark, data_dir).catalog_tables, "customer")


def search_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live columns whose name or comment contains 'email'."""
    return catalog.search_columns(_r(spark, data_dir).catalog_columns, "email")


def doc_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: total and documented columns, and the documented percentage."""
    return catalog.doc_coverage(_r(spark, data_dir).catalog_columns)


def doc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: column-weighted documentation percentage and table counts."""
    return catalog.doc_summary(catalog.doc_coverage(_r(spark, data_dir).catalog_columns))


def underdocumented_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables with fewer than half their columns documented."""
    return catalog.underdocumented_tables(catalog.doc_coverage(_r(spark, data_dir).catalog_columns))


def table_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate P50/P90/P99 size of live base tables per database."""
    return catalog.table_size_percentiles(_r(spark, data_dir).catalog_tables)


# Personal data and policies --------------------------------------------------

def pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose name suggests personal data, with the category."""
    return pii.pii_columns(_r(spark, data_dir).catalog_columns)


def policy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachments of the five governance policy kinds."""
    return policies.policy_coverage(_r(spark, data_dir).policy_refs)


def masking_policy_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where masking policies are attached."""
    return policies.masking_policy_refs(_r(spark, data_dir).policy_refs).orderBy(
        "POLICY_NAME", "REF_DATABASE_NAME", "REF_SCHEMA_NAME", "REF_ENTITY_NAME", "REF_COLUMN_NAME")


def policies_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy attachments per database and kind."""
    return policies.policies_by_kind(policies.policy_coverage(_r(spark, data_dir).policy_refs))


def policy_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles that own or may apply each masking policy."""
    return policies.policy_grants(_r(spark, data_dir).role_grants)


def policy_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy attachments whose table or column is no longer live."""
    r = _r(spark, data_dir)
    return policies.policy_orphans(r.policy_refs, r.catalog_tables, r.catalog_columns)


def pii_mask_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every personal-data column with its masked flag (bare-name matching)."""
    r = _r(spark, data_dir)
    return pii.pii_mask_status(pii.pii_columns(r.catalog_columns), r.policy_refs, match="name")


def unmasked_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-data columns no policy covers."""
    return pii.unmasked_pii(pii_mask_status(spark, data_dir))


def masking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitive-looking columns without a masking policy on the same table and column name."""
    r = _r(spark, data_dir)
    return pii.masking_gaps(r.catalog_columns, r.policy_refs)


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: personal-data columns, tables affected and unmasked columns."""
    return pii.pii_summary(pii_mask_status(spark, data_dir))


def pii_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-data columns per database and category."""
    return pii.pii_by_category(pii.pii_columns(_r(spark, data_dir).catalog_columns))


def untagged_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-data columns without a live sensitivity tag."""
    r = _r(spark, data_dir)
    return pii.untagged_pii(pii.pii_columns_with_table_id(r.catalog_columns), r.tag_refs)


# Grants ----------------------------------------------------------------------

def privileged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding a live administrator role."""
    return grants.privileged_users(_r(spark, data_dir).user_grants).orderBy("ROLE_NAME", "USER_NAME")


def public_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live privileges granted to PUBLIC (first 100)."""
    return grants.public_grants(_r(spark, data_dir).role_grants)


def principal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live users, live roles and privileged assignments."""
    r = _r(spark, data_dir)
    return grants.principal_counts(r.user_grants, r.role_grants)


def privileged_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders per administrator role."""
    return grants.privileged_by_role(grants.privileged_users(_r(spark, data_dir).user_grants))


def effective_role_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's roles through the hierarchy, with the fewest hops."""
    r = _r(spark, data_dir)
    return grants.effective_role_grants(r.user_grants, r.role_grants)


def grants_on_dropped_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live privileges on tables and views that no longer exist."""
    r = _r(spark, data_dir)
    return grants.grants_on_dropped_objects(r.role_grants, r.catalog_tables)


def dormant_privileged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administrators who ran no query in the last 30 days."""
    r = _r(spark, data_dir)
    return grants.dormant_privileged_users(grants.privileged_users(r.user_grants),
                                           r.access_history, EXPORT_AS_OF, days=30)


# Access audit ------------------------------------------------------------------

def top_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by queries in the last 7 days."""
    return access.top_readers(_r(spark, data_dir).access_history, EXPORT_AS_OF)


def top_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects ranked by reads in the last 7 days."""
    return access.top_objects(_r(spark, data_dir).access_history, EXPORT_AS_OF)


def top_modified_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects ranked by writes in the last 7 days."""
    return access.top_modified_objects(_r(spark, data_dir).access_history, EXPORT_AS_OF)


def off_hours_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest queries run before 06:00 or from 22:00 in the last 7 days."""
    return access.off_hours_access(_r(spark, data_dir).access_history, EXPORT_AS_OF)


def access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline access figures for the last 7 days (capped list lengths)."""
    return access.access_summary(_r(spark, data_dir).access_history, EXPORT_AS_OF)


def approx_distinct_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads and estimated distinct readers per object over the whole history."""
    return access.approx_distinct_readers(_r(spark, data_dir).access_history)


def approx_top_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects above 1% of all reads, with approximate read counts."""
    return access.approx_top_objects(_r(spark, data_dir).access_history)


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user-day scored against the user's own baseline."""
    return access.access_anomaly_scores(_r(spark, data_dir).access_history)


def unused_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live tables and views nobody touched in the last 30 days."""
    r = _r(spark, data_dir)
    return access.unused_tables(catalog.table_inventory(r.catalog_tables), r.access_history,
                                EXPORT_AS_OF, days=30)


# Scoring -----------------------------------------------------------------------

def score_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-data pillar (0-25) per scope."""
    r = _r(spark, data_dir)
    return scoring.score_pii(r.catalog_columns, r.policy_refs, r.catalog_tables)


def score_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documentation pillar (0-25) per scope."""
    r = _r(spark, data_dir)
    return scoring.score_docs(r.catalog_columns, r.catalog_tables)


def score_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy pillar (0-25) per scope."""
    r = _r(spark, data_dir)
    return scoring.score_policy(r.catalog_tables, r.policy_refs)


def score_rbac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privilege pillar (0-25), account-wide."""
    r = _r(spark, data_dir)
    return scoring.score_rbac(r.user_grants, r.role_grants, spark)


def governance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 score and grade for every database and database-schema scope."""
    r = _r(spark, data_dir)
    return scoring.governance_score(r.catalog_tables, r.catalog_columns, r.policy_refs,
                                    r.user_grants, r.role_grants)


def pillar_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pillar of each scope rated good, ok or bad."""
    return scoring.pillar_status(governance_score(spark, data_dir))


def estate_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: base tables, views, personal-data columns, attachments, schemas."""
    from .plans import overview
    r = _r(spark, data_dir)
    return overview.estate_overview(r.catalog_tables, r.catalog_columns, r.policy_refs)





# Lineage -----------------------------------------------------------------------

def object_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage edges within two hops downstream of RAW.LANDING.EVENTS_RAW."""
    return lineage.object_lineage(_r(spark, data_dir).lineage_edges, "RAW.LANDING.EVENTS_RAW",
                                  "TABLE", "DOWNSTREAM", 2)


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column lineage within three hops upstream of V_CUSTOMER_360.EMAIL."""
    return lineage.column_lineage(_r(spark, data_dir).lineage_edges, "ANALYTICS", "REPORTING",
                                  "V_CUSTOMER_360", "EMAIL", "UPSTREAM", 3)


def lineage_around(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage within two hops of DIM_CUSTOMER, both ways, looked up in an index of all edges."""
    path = scratch_path(spark, "lineage_index")
    lineage.write_lineage_index(_r(spark, data_dir).lineage_edges, path)
    up, down = (lineage.indexed_lineage(spark, path, "ANALYTICS.CORE.DIM_CUSTOMER", direction=way).select(F.lit(way).alias("DIRECTION"), "*")
                for way in ("UPSTREAM", "DOWNSTREAM"))
    return up.unionByName(down)


def lineage_impact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: direct targets and distinct objects within five hops."""
    return lineage.lineage_impact_counts(_r(spark, data_dir).lineage_edges)


def pii_lineage_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-data columns traced downstream, with mask status of each copy."""
    r = _r(spark, data_dir)
    return lineage.pii_lineage_propagation(pii.pii_columns(r.catalog_columns), r.lineage_edges,
                                           r.policy_refs)


def ingestion_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """File loads per stage location and target table."""
    return lineage.load_edges(_r(spark, data_dir).load_history).select(
        "STAGE_LOCATION", "DATABASE_NAME", "SCHEMA_NAME", "TABLE_NAME", "TARGET", "LOADS")


def lineage_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage and ingestion edges around RAW.LANDING.EVENTS_RAW, typed for drawing."""
    r = _r(spark, data_dir)
    return lineage.lineage_graph(r.lineage_edges, r.load_history, "RAW.LANDING.EVENTS_RAW")


# Remediation -----------------------------------------------------------------

def masking_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One masking fix per unmasked personal-data column."""
    return remediation.masking_fixes(unmasked_pii(spark, data_dir)).select(
        "COLUMN_ID", "DATABASE_NAME", "PRIORITY", "TYPE", "TARGET", "PII_CATEGORY", "POLICY_NAME",
        "VALUE_TYPE")


def documentation_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One documentation fix per table under half documented."""
    return remediation.documentation_fixes(underdocumented_tables(spark, data_dir)).select(
        "DATABASE_NAME", "TABLE_SCHEMA", "TABLE_NAME", "PRIORITY", "TYPE", "TARGET", "PII_CATEGORY",
        "UNDOCUMENTED_COLUMNS")


def privilege_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replacement of every ACCOUNTADMIN grant when more than three users hold it."""
    return remediation.privilege_fixes(grants.privileged_users(_r(spark, data_dir).user_grants))


def _plan(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _r(spark, data_dir)
    return remediate.plan_with_actions(r.catalog_tables, r.catalog_columns, r.policy_refs,
                                       r.user_grants)


def remediation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fixes ranked within each database's plan."""
    return _plan(spark, data_dir).select(*remediation.PLAN_COLUMNS)


def remediation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixes per priority for each plan; counting needs no ranking."""
    r = _r(spark, data_dir)
    return remediation.remediation_summary(
        remediate.items_with_actions(r.catalog_tables, r.catalog_columns, r.policy_refs, r.user_grants))


def apply_remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fix applied to new copies of the metadata; returns the new policy attachments."""
    r = _r(spark, data_dir)
    items = remediate.items_with_actions(r.catalog_tables, r.catalog_columns, r.policy_refs, r.user_grants)
    out = remediate.apply_remediations(spark, items, r.catalog_tables,
                                       r.policy_refs, r.user_grants, EXPORT_AS_OF,
                                       scratch_path(spark, "apply_remediations"))
    return out["policy_refs"]


def fix_and_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: score before and after applying every fix."""
    r = _r(spark, data_dir)
    return remediate.fix_and_rescan(spark, r.catalog_tables, r.catalog_columns, r.policy_refs,
                                    r.user_grants, r.role_grants, EXPORT_AS_OF,
                                    scratch_path(spark, "fix_and_rescan"))


def governance_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full assessment for every scope, appended to a new history store."""
    r = _r(spark, data_dir)
    return scan.run_scan(spark, r.catalog_tables, r.catalog_columns, r.policy_refs,
                         r.user_grants, r.role_grants,
                         datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0),
                         scratch_path(spark, "scan_history"))


# Governed table: masking ------------------------------------------------------

GOVERNED_TABLE = ("CRM", "CORE", "PERSON_RECORDS")
DEFAULT_ROLE = "DATA_ANALYST"


def mask_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The governed table masked by name category for DATA_ANALYST."""
    return masking.mask_by_category(_r(spark, data_dir).person_records, DEFAULT_ROLE)


def publish_masked_copy(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """A masked copy of the governed table written to a new location per role."""
    r = _r(spark, data_dir)
    db, schema, table = GOVERNED_TABLE
    cats = (pii.pii_columns(r.catalog_columns, db, schema)
            .filter(F.col("TABLE_NAME") == F.lit(table))
            .select("COLUMN_NAME", "PII_CATEGORY").collect())
    categories = masking.column_categories(r.person_records)
    categories.update({row["COLUMN_NAME"]: row["PII_CATEGORY"] for row in cats})
    masked = masking.mask_by_category(r.person_records, role, categories)
    path = scratch_path(spark, "masked_copies", role)
    masked.write.parquet(path)
    return spark.read.schema(masked.schema).parquet(path)


def masked_copy_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal values that the published copy for DATA_ANALYST still shows."""
    return masking.masked_copy_leaks(_r(spark, data_dir).person_records, publish_masked_copy(spark, data_dir))


def data_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed records grouped by the person they belong to."""
    return subjects.data_subjects(_r(spark, data_dir).person_records)


def mask_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The governed table under its attached masking policies for DATA_ANALYST."""
    r = _r(spark, data_dir)
    bindings = masking.table_policy_bindings(r.policy_refs, *GOVERNED_TABLE)
    return masking.mask_by_policy(r.person_records, bindings, DEFAULT_ROLE)


def mask_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The governed table with sensitivity-tagged text columns redacted for DATA_ANALYST."""
    r = _r(spark, data_dir)
    tagged = masking.table_tagged_columns(r.tag_refs, *GOVERNED_TABLE)
    return masking.mask_by_tag(r.person_records, tagged, DEFAULT_ROLE)


def masked_view(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Per source system counts seen through the masked view."""
    r = _r(spark, data_dir)
    bindings = masking.table_policy_bindings(r.policy_refs, *GOVERNED_TABLE)
    view = masking.register_masked_view(
        masking.mask_by_policy(r.person_records, bindings, role), f"person_records_{role.lower()}")
    return masking.email_exposure_by_source(spark, view)


# Classification ----------------------------------------------------------------

def classify_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the governed table classified from its values."""
    return classify.classify_values(_r(spark, data_dir).person_records)


def classification_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored classification payloads as one row per column."""
    return classify.classification_results(_r(spark, data_dir).classification_latest)


def latest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of completed classifications with their categories."""
    return classify.latest_classification(_r(spark, data_dir).classification_latest)


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified columns per privacy and semantic category."""
    return classify.classification_summary(latest_classification(spark, data_dir))


def reclassify_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live base tables never classified or changed since."""
    r = _r(spark, data_dir)
    return classify.reclassify_queue(r.catalog_tables, r.classification_latest)


# Quality metrics -----------------------------------------------------------------

def metric_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the governed table."""
    return quality.metric_null_count(_r(spark, data_dir).person_records)


def metric_null_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null percentage per column of the governed table."""
    return quality.metric_null_percent(_r(spark, data_dir).person_records)


def metric_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate non-null values per column of the governed table."""
    return quality.metric_duplicate_count(_r(spark, data_dir).person_records)


def metric_unique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per column of the governed table."""
    return quality.metric_unique_count(_r(spark, data_dir).person_records)


def metric_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every governance relation."""
    r = _r(spark, data_dir)
    return quality.metric_row_count({name: r.get(name) for name in GOVERNANCE_RELATIONS})


def metric_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from the newest event time to the export instant."""
    r = _r(spark, data_dir)
    return quality.metric_freshness({
        "person_records": (r.person_records, "UPDATED_AT"),
        "access_history": (r.access_history, "QUERY_START_TIME"),
        "load_history": (r.load_history, "LAST_LOAD_TIME"),
    }, EXPORT_AS_OF)


def metric_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics attached to tables."""
    return quality.metric_references(_r(spark, data_dir).metric_refs)


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: tables with a metric, base tables, and their ratio."""
    r = _r(spark, data_dir)
    return quality.metric_coverage(r.metric_refs, r.catalog_tables)


def classify_new_files(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The governed table's columns judged by their values; with the ``store_path`` of an earlier run, only new files are read."""
    return classify.classify_new_files(spark, relation_path(data_dir, "person_records"), schemas.PERSON_RECORDS,
                                       store_path or scratch_path(spark, "value_matches"))


def scheduled_metrics(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The governed table's attached metrics; with the ``store_path`` of an earlier run, only new files are read."""
    return quality.scheduled_metrics(_r(spark, data_dir).metric_refs, relation_path(data_dir, "person_records"), schemas.PERSON_RECORDS,
                                     store_path or scratch_path(spark, "column_stats"), *GOVERNED_TABLE, EXPORT_AS_OF)


def run_attached_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every started metric attachment of the governed table, evaluated and appended."""
    r = _r(spark, data_dir)
    results = quality.run_attached_metrics(r.metric_refs, r.person_records, *GOVERNED_TABLE,
                                           EXPORT_AS_OF)
    path = scratch_path(spark, "metric_results")
    results.write.mode("append").parquet(path)
    return spark.read.schema(results.schema).parquet(path)


def pii_in_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose notes embed e-mail addresses or phone numbers."""
    return pii.pii_in_free_text(_r(spark, data_dir).person_records)


def pii_access_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who read unmasked personal-data columns in the last 30 days."""
    r = _r(spark, data_dir)
    exposed = pii.unmasked_pii(pii.pii_mask_status(pii.pii_columns(r.catalog_columns), r.policy_refs,
                                                   match="qualified"))
    return access.pii_access_exposure(r.access_history, exposed, EXPORT_AS_OF, days=30)


def effective_pii_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many unmasked personal-data columns each user can read, by category."""
    r = _r(spark, data_dir)
    exposed = pii.unmasked_pii(pii.pii_mask_status(pii.pii_columns(r.catalog_columns), r.policy_refs,
                                                   match="qualified"))
    return grants.effective_pii_readers(r.user_grants, r.role_grants, exposed)


def access_recertification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every privilege on live tables against its use in the last 30 days; unused ones go to a revocation list."""
    r = _r(spark, data_dir)
    found = stored(grants.access_recertification(r.role_grants, r.user_grants, r.catalog_tables, r.access_history,
                                                 EXPORT_AS_OF, days=30), "access_recertification")
    found.filter(F.col("ACTIVE_HOLDERS") == 0).write.parquet(scratch_path(spark, "revocation_list"))
    return found


def propagate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stricter sensitivity tags for columns downstream of sensitive ones, written out as proposals."""
    r = _r(spark, data_dir)
    return stored(lineage.propagate_sensitivity(r.lineage_edges, r.tag_refs), "proposed_tags")


def stale_documentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables altered after their comment was written, most read first."""
    r = _r(spark, data_dir)
    return descriptions.stale_documentation(catalog.table_inventory(r.catalog_tables),
                                            read_relation(spark, data_dir, "comment_history"), r.access_history)


def contacts_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is responsible for every live table after all contact requests.

    Writes the contacts, the assignments in force, and the invalid requests.
    """
    valid, invalid = stewardship.valid_contact_requests(read_relation(spark, data_dir, "contact_requests"))
    contacts, assignments = stewardship.assignments_in_force(valid)
    invalid.write.parquet(scratch_path(spark, "contacts_in_force", "quarantine"))
    return stewardship.contacts_in_force(
        catalog.table_inventory(_r(spark, data_dir).catalog_tables),
        stored(contacts, "contacts_in_force/contacts"), stored(assignments, "contacts_in_force/assignments"))


def access_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four ranked access lists written out; returns uncapped totals."""
    return audit.access_audit_report(spark, _r(spark, data_dir).access_history, EXPORT_AS_OF,
                                     scratch_path(spark, "access_audit"), days=7)


# Tags, contacts, scanners, descriptions ------------------------------------------------

def tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags in use."""
    return tags.tag_inventory(_r(spark, data_dir).tag_refs)


def tag_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag assignments on live objects (first 1000)."""
    return tags.tag_references(_r(spark, data_dir).tag_refs)


def assign_tags(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Sensitivity and PII-type tags requested for personal-data columns; those not set yet go to the log of changes."""
    r = _r(spark, data_dir)
    requests = tags.pii_tag_requests(pii.pii_columns_with_table_id(r.catalog_columns))
    definitions = stored(tags.tag_definitions(r.tag_refs, tags.DEFAULT_TAG_VALUES), "tag_definitions")
    results = tags.assign_tags(requests, r.tag_refs, definitions, log_path or scratch_path(spark, "assign_tags"))
    return results.select("COLUMN_ID", "OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", "COLUMN_NAME",
                          "TAG_NAME", "TAG_VALUE", "RESULT")


def auto_classify(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Classification tags for the governed table; those not set yet go to the log of changes."""
    r = _r(spark, data_dir)
    rows = classify_tags.auto_classify_tables({GOVERNED_TABLE: r.person_records}, r.catalog_tables, r.tag_refs,
                                              log_path or scratch_path(spark, "auto_classify"), EXPORT_AS_OF)
    return rows.select("OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", "COLUMN_NAME", "TAG_DATABASE",
                       "TAG_SCHEMA", "TAG_NAME", "TAG_VALUE", "DOMAIN", "APPLY_METHOD")


def contact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steward and approver assignments on live tables."""
    r = _r(spark, data_dir)
    return stewardship.contact_references(r.catalog_tables, r.tag_refs)


def contact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts account-wide."""
    r = _r(spark, data_dir)
    return stewardship.contact_inventory(r.catalog_tables, r.tag_refs)


def stewardship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, assignments and steward assignments."""
    r = _r(spark, data_dir)
    return stewardship.stewardship_summary(stewardship.contact_inventory(r.catalog_tables, r.tag_refs),
                                           stewardship.contact_references(r.catalog_tables, r.tag_refs))


def assign_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owning roles become SUPPORT contacts of their live tables (purpose given loosely)."""
    r = _r(spark, data_dir)
    existing = stewardship.steward_references(r.catalog_tables, r.tag_refs).unionByName(
        stewardship.approver_references(r.catalog_tables))
    requests = (r.catalog_tables.filter(F.col("DELETED").isNull() & F.col("TABLE_OWNER").isNotNull())
                .select(F.col("TABLE_CATALOG").alias("OBJECT_DATABASE"),
                        F.col("TABLE_SCHEMA").alias("OBJECT_SCHEMA"),
                        F.col("TABLE_NAME").alias("OBJECT_NAME"), F.lit("TABLE").alias("OBJECT_DOMAIN"),
                        F.col("TABLE_CATALOG").alias("CONTACT_DATABASE"),
                        F.lit(stewardship.CONTACT_SCHEMA).alias("CONTACT_SCHEMA"),
                        F.col("TABLE_OWNER").alias("CONTACT_NAME"), F.lit(" support ").alias("PURPOSE")))
    new_refs, created = stewardship.assign_contacts(existing, requests)
    out = scratch_path(spark, "assign_contacts")
    created.write.parquet(f"{out}/contacts_created")
    new_refs.write.parquet(f"{out}/contact_refs")
    return spark.read.parquet(f"{out}/contact_refs")


def _findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_relation(spark, data_dir, "security_findings")


def recent_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of the built-in grant scanners."""
    return findings.recent_findings(_findings(spark, data_dir))


def findings_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings per severity."""
    return findings.findings_by_severity(_findings(spark, data_dir))


def scanner_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in scanners with schedule and last run."""
    return findings.scanner_inventory(_findings(spark, data_dir))


def suggest_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A template description for every undocumented live column."""
    return descriptions.suggest_descriptions(_r(spark, data_dir).catalog_columns)


def apply_descriptions(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Column comments filled from the suggestions, which go to a log that is read with the columns."""
    cols, log_path = _r(spark, data_dir).catalog_columns, log_path or scratch_path(spark, "apply_descriptions")
    suggested = descriptions.suggest_descriptions(descriptions.described_columns(cols, log_path)).select(
        "COLUMN_ID", F.col("SUGGESTED_DESCRIPTION").alias("DESCRIPTION"))
    descriptions.log_descriptions(cols, suggested, log_path)
    return descriptions.described_columns(cols, log_path)


# Learned column categories ---------------------------------------------------------------

def column_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned semantic category for every live column."""
    r = _r(spark, data_dir)
    labelled = models.labelled_columns(r.classification_latest, r.catalog_columns)
    model, evaluation = models.train_column_model(labelled)
    out = scratch_path(spark, "column_category_model")
    model.write().save(f"{out}/model")
    evaluation.write.parquet(f"{out}/evaluation")
    return models.predict_column_categories(model, r.catalog_columns, labelled)


# Loading and harvesting ------------------------------------------------------------------

def load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated catalog columns (with tables and quarantines written alongside)."""
    out = metadata.load_metadata(spark, relation_path(data_dir, "catalog_tables"),
                                 relation_path(data_dir, "catalog_columns"),
                                 scratch_path(spark, "load_metadata"))
    return out["catalog_columns"]


def _governance_datasets(data_dir: str, names) -> list:
    return [(relation_path(data_dir, n), "GOVERNANCE", "RAW", n.upper()) for n in names]


def harvest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table inventory rows built from the governance datasets themselves."""
    rows = harvest.harvest_tables(spark, _governance_datasets(data_dir, GOVERNANCE_RELATIONS))
    path = scratch_path(spark, "harvest_tables")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def harvest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column inventory rows read from the datasets' Parquet footers."""
    return harvest.harvest_columns(spark, _governance_datasets(
        data_dir, ["catalog_tables", "access_history", "person_records"]))


# Streaming monitors: a run with the ``work_dir`` of an earlier one goes on where that ended ------

def monitor_metrics(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly quality metrics of the governed table read as a stream."""
    from .streaming import monitors
    source, file_glob = stream_source(spark, data_dir, "person_records")
    return monitors.monitor_metrics(spark, source, work_dir or scratch_path(spark, "monitor_metrics"),
        schemas.PERSON_RECORDS, file_glob=file_glob)


def access_stream_hourly(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly per-user query and object counts from the access stream."""
    from .streaming import monitors
    source, file_glob = stream_source(spark, data_dir, "access_history")
    return monitors.access_stream_hourly(spark, source, work_dir or scratch_path(spark, "access_stream_hourly"),
        schemas.ACCESS_HISTORY, file_glob=file_glob)


def off_hours_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per user and day, off-hours query counts at or over 10, from the access stream."""
    from .streaming import monitors
    source, file_glob = stream_source(spark, data_dir, "access_history")
    return monitors.off_hours_stream(spark, source, work_dir or scratch_path(spark, "off_hours_stream"),
        schemas.ACCESS_HISTORY, file_glob=file_glob)


def load_stream_monitor(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly loads, rows and errors per table from the load stream."""
    from .streaming import monitors
    source, file_glob = stream_source(spark, data_dir, "load_history")
    return monitors.load_stream_monitor(spark, source, work_dir or scratch_path(spark, "load_stream_monitor"),
        schemas.LOAD_HISTORY, file_glob=file_glob)


def pii_exposure_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles that can read unmasked personal columns, by grants of their own or inherited ones, with the columns."""
    r = _r(spark, data_dir)
    exposed = pii.unmasked_pii(pii.pii_mask_status(pii.pii_columns(r.catalog_columns), r.policy_refs,
                                                   match="qualified"))
    return grants.pii_exposure_by_role(r.user_grants, r.role_grants, exposed)


def classification_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose value, name and tag evidence disagree."""
    r = _r(spark, data_dir)
    return classify.classification_drift(r.catalog_columns, r.classification_latest, r.tag_refs)
