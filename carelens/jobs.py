"""Job registry. Each job takes a SparkSession and a directory of input tables, and returns a DataFrame."""

from carelens.analytics.cards import (
    adverse_events_after_doses,
    immunisation_cards,
    overdue_children,
)
from carelens.analytics.coverage import (
    cohort_coverage,
    dose_dropout_by_location,
    full_immunisation_by_district,
    missed_opportunities,
    monthly_dose_rollup,
)
from carelens.analytics.facilities import (
    location_subtree_totals,
    out_of_area_flows,
    reporting_timeliness,
)
from carelens.analytics.growth import (
    approx_weight_percentiles,
    growth_faltering_runs,
    underweight_prevalence,
)
from carelens.analytics.sketches import approx_children_reached, approx_frequent_answers
from carelens.analytics.stock import (
    stock_monthly_ledger,
    stockout_periods,
    vaccine_wastage,
)
from carelens.clinical.doses import vaccine_doses
from carelens.clinical.store import load_encounter_store, rebucket_encounter_store
from carelens.clinical.weights import previous_weight
from carelens.dimensions.importing import import_flat_source_tables
from carelens.dimensions.loading import load_dimension_tables
from carelens.dimensions.places import admin_areas, location_ancestors, location_export
from carelens.dimensions.staff import worker_roster
from carelens.documents.answers import birth_form_answers
from carelens.documents.attribution import event_facility_provider
from carelens.documents.downloads import build_sync_downloads
from carelens.documents.search import search_documents, store_searchable_documents
from carelens.documents.uploads import ingest_upload_batches, upsert_uploaded_documents
from carelens.documents.validation import validate_synced_ids
from carelens.documents.views import (
    client_view,
    event_header_views,
    event_obs_views,
    event_view,
    refresh_document_views,
)
from carelens.identity.duplicates import (
    duplicate_child_candidates,
    duplicate_child_clusters,
    shared_register_ids,
)
from carelens.identity.families import family_groups, maternal_lineage
from carelens.identity.merging import merge_duplicate_children
from carelens.models.demand import vaccine_demand_forecast
from carelens.models.dropout import dropout_risk_model
from carelens.models.linkage import record_linkage_model
from carelens.models.segments import facility_segments
from carelens.models.z_scores import z_score_imputation
from carelens.plans.amendments import birth_register_amendments, compare_releases
from carelens.plans.archive import archive_reports, restore_archived_reports
from carelens.plans.drills import archive_drill, restart_drill
from carelens.plans.nightly import nightly_run
from carelens.plans.repairs import repair_and_report_run
from carelens.plans.reporting_schema import publish_reporting_schema
from carelens.privacy.audit import masking_leak_audit
from carelens.privacy.clients import mask_client_attributes, mask_clients
from carelens.privacy.database import pseudonymise_database
from carelens.privacy.document_ids import hash_document_ids
from carelens.privacy.mapping import client_id_mapping
from carelens.privacy.policy import mask_by_policy
from carelens.privacy.remapping import remap_client_references
from carelens.privacy.substitutes import draw_substitute_numbers
from carelens.quality.backfill import backfill_encounter_locations
from carelens.quality.constraints import constraint_violations
from carelens.quality.duplicates import (
    duplicate_encounter_groups,
    void_duplicate_encounters,
)
from carelens.quality.in_place import (
    consolidate_records_in_place,
    repair_tables_in_place,
    undo_consolidation,
)
from carelens.quality.links import dangling_references
from carelens.quality.migration import load_concept_names, migrate_concept_names
from carelens.quality.org_units import count_invalid_org_units, repair_org_unit_ids
from carelens.quality.photos import upsert_photo_attributes
from carelens.quality.profile import document_path_profile
from carelens.quality.reconciliation import store_reconciliation
from carelens.quality.replay import replay_missing_events
from carelens.quality.timelines import (
    dose_date_mismatches,
    dose_schedule_errors,
    services_after_death,
)
from carelens.quality.unreadable import unreadable_values
from carelens.reports.activity import activity_report, monthly_activity_summary
from carelens.reports.births import birth_register
from carelens.reports.encounters import encounter_report, unique_encounter_report
from carelens.reports.registrations import civil_register, registration_report
from carelens.reports.stock import stock_activity_report, stock_report
from carelens.reports.visits import visit_report, visit_report_exclusions
from carelens.sources.catalog import list_releases, query_published
from carelens.streaming.alerts import stream_unpushed_events, stream_weight_alerts
from carelens.streaming.documents import (
    incremental_view_refresh,
    stream_current_clients,
)
from carelens.streaming.messages import stream_child_names, stream_contact_status
from carelens.streaming.sessions import stream_provider_sessions
from carelens.streaming.totals import stream_daily_doses, stream_stock_balances

JOBS_BY_AREA = {
    "plans": (
        nightly_run,
        archive_reports,
        restore_archived_reports,
        repair_and_report_run,
        publish_reporting_schema,
        birth_register_amendments,
        compare_releases,
        restart_drill,
        archive_drill,
    ),
    "sources": (
        query_published,
        list_releases,
    ),
    "reports": (
        visit_report,
        birth_register,
        stock_report,
        stock_activity_report,
        activity_report,
        encounter_report,
        unique_encounter_report,
        registration_report,
        civil_register,
        monthly_activity_summary,
        visit_report_exclusions,
    ),
    "documents": (
        refresh_document_views,
        ingest_upload_batches,
        event_view,
        client_view,
        event_header_views,
        event_obs_views,
        birth_form_answers,
        event_facility_provider,
        upsert_uploaded_documents,
        validate_synced_ids,
        build_sync_downloads,
        store_searchable_documents,
        search_documents,
    ),
    "dimensions": (
        import_flat_source_tables,
        load_dimension_tables,
        worker_roster,
        location_export,
        admin_areas,
        location_ancestors,
    ),
    "clinical": (
        previous_weight,
        vaccine_doses,
        load_encounter_store,
        rebucket_encounter_store,
    ),
    "privacy": (
        pseudonymise_database,
        client_id_mapping,
        mask_clients,
        mask_client_attributes,
        mask_by_policy,
        remap_client_references,
        hash_document_ids,
        masking_leak_audit,
        draw_substitute_numbers,
    ),
    "quality": (
        backfill_encounter_locations,
        void_duplicate_encounters,
        duplicate_encounter_groups,
        upsert_photo_attributes,
        count_invalid_org_units,
        repair_org_unit_ids,
        migrate_concept_names,
        load_concept_names,
        replay_missing_events,
        repair_tables_in_place,
        consolidate_records_in_place,
        undo_consolidation,
        constraint_violations,
        unreadable_values,
        dangling_references,
        document_path_profile,
        dose_schedule_errors,
        dose_date_mismatches,
        store_reconciliation,
        services_after_death,
    ),
    "analytics": (
        immunisation_cards,
        monthly_dose_rollup,
        cohort_coverage,
        dose_dropout_by_location,
        overdue_children,
        missed_opportunities,
        adverse_events_after_doses,
        underweight_prevalence,
        growth_faltering_runs,
        stock_monthly_ledger,
        stockout_periods,
        vaccine_wastage,
        out_of_area_flows,
        reporting_timeliness,
        location_subtree_totals,
        approx_children_reached,
        approx_weight_percentiles,
        approx_frequent_answers,
        full_immunisation_by_district,
    ),
    "identity": (
        duplicate_child_candidates,
        maternal_lineage,
        family_groups,
        duplicate_child_clusters,
        merge_duplicate_children,
        shared_register_ids,
    ),
    "streaming": (
        stream_contact_status,
        stream_child_names,
        incremental_view_refresh,
        stream_current_clients,
        stream_daily_doses,
        stream_stock_balances,
        stream_weight_alerts,
        stream_provider_sessions,
        stream_unpushed_events,
    ),
    "models": (
        dropout_risk_model,
        z_score_imputation,
        vaccine_demand_forecast,
        record_linkage_model,
        facility_segments,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
