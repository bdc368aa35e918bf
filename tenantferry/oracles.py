"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant lives beside its query's code; this module only collects them by query name.  The
SQL reads views named after the tables and uses the default plan 1.  Queries whose output has
open parts (the request queue's final tables) have no entry.
"""

from __future__ import annotations

from tenantferry import queries
from tenantferry.plans import audit, backup, dryrun, jobs, moves, restore, scope, sync
from tenantferry.streaming import requests


def reference_sql() -> dict[str, str]:
    return {
        "plan_keys": scope.PLAN_KEYS_SQL,
        "plan_tenant_rejects": scope.PLAN_TENANT_REJECTS_SQL,
        "extract_users": backup.EXTRACT_USERS_SQL,
        "extract_users_exact": backup.EXTRACT_USERS_EXACT_SQL,
        "extract_memberships": backup.EXTRACT_MEMBERSHIPS_SQL,
        "extract_groups": backup.EXTRACT_GROUPS_SQL,
        "staged_users_after_backup": backup.STAGED_USERS_AFTER_BACKUP_SQL,
        "staged_memberships_after_backup": backup.STAGED_MEMBERSHIPS_AFTER_BACKUP_SQL,
        "staged_groups_after_backup": backup.STAGED_GROUPS_AFTER_BACKUP_SQL,
        "backup_plan": backup.BACKUP_PLAN_SQL,
        "backup_all_plans": backup.BACKUP_ALL_PLANS_SQL,
        "backup_all_plans_memberships": backup.BACKUP_ALL_PLANS_MEMBERSHIPS_SQL,
        "backup_all_plans_groups": backup.BACKUP_ALL_PLANS_GROUPS_SQL,
        "backup_size_by_plan": dryrun.BACKUP_SIZE_BY_PLAN_SQL,
        "purge_users": restore.PURGE_USERS_SQL,
        "purge_memberships": restore.PURGE_MEMBERSHIPS_SQL,
        "purge_task_records": restore.PURGE_TASK_RECORDS_SQL,
        "purge_task_flows": restore.PURGE_TASK_FLOWS_SQL,
        "purged_task_records": restore.PURGED_TASK_RECORDS_SQL,
        "purge_task_records_stream": restore.PURGE_TASK_RECORDS_SQL,
        "restore_users": restore.RESTORE_USERS_SQL,
        "restore_memberships": restore.RESTORE_MEMBERSHIPS_SQL,
        "restore_groups": restore.RESTORE_GROUPS_SQL,
        "restored_user_ids": restore.RESTORED_USER_IDS_SQL,
        "restored_membership_ids": restore.RESTORED_MEMBERSHIP_IDS_SQL,
        "restored_group_ids": restore.RESTORED_GROUP_IDS_SQL,
        "restore_plan": restore.RESTORE_PLAN_SQL,
        "orphan_task_records_after_restore": restore.ORPHAN_TASK_RECORDS_AFTER_RESTORE_SQL,
        "restore_impact_by_plan": dryrun.RESTORE_IMPACT_BY_PLAN_SQL,
        "routing_key_anomalies": audit.ROUTING_KEY_ANOMALIES_SQL,
        "cross_tenant_login_collisions": audit.CROSS_TENANT_LOGIN_COLLISIONS_SQL,
        "plan_overlap_tenants": audit.PLAN_OVERLAP_TENANTS_SQL,
        "orphan_memberships": audit.ORPHAN_MEMBERSHIPS_SQL,
        "dangling_staged_memberships": audit.DANGLING_STAGED_MEMBERSHIPS_SQL,
        "unscoped_staged_users": audit.UNSCOPED_STAGED_USERS_SQL,
        "staged_group_conflicts": audit.STAGED_GROUP_CONFLICTS_SQL,
        "collation_sensitive_links": audit.COLLATION_SENSITIVE_LINKS_SQL,
        "dangling_parent_links": audit.DANGLING_PARENT_LINKS_SQL,
        "tenant_sizes": audit.TENANT_SIZES_SQL,
        "staged_duplicate_rows": audit.STAGED_DUPLICATE_ROWS_SQL,
        "migrate": jobs.MIGRATE_SQL,
        "run_migration_requests": requests.RUN_MIGRATION_REQUESTS_SQL,
        "roundtrip_loss_summary": dryrun.ROUNDTRIP_LOSS_SUMMARY_SQL,
        "snapshot_drift_users": audit.SNAPSHOT_DRIFT_USERS_SQL,
        "snapshot_drift_memberships": audit.SNAPSHOT_DRIFT_MEMBERSHIPS_SQL,
        "staged_user_login_conflicts": audit.STAGED_USER_LOGIN_CONFLICTS_SQL,
        "post_restore_orphan_memberships": audit.POST_RESTORE_ORPHAN_MEMBERSHIPS_SQL,
        "restore_rerun_drift": audit.RESTORE_RERUN_DRIFT_SQL,
        "group_ancestors": queries.GROUP_ANCESTORS_SQL,
        "plan_coverage": audit.PLAN_COVERAGE_SQL,
        "restore_plan_exact": restore.RESTORE_PLAN_EXACT_SQL,
        "tenant_move_preview": moves.TENANT_MOVE_PREVIEW_SQL,
        "move_reconciliation": moves.MOVE_RECONCILIATION_SQL,
        "move_task_history": moves.MOVE_TASK_HISTORY_SQL,
        "move_without_login_clashes": moves.MOVE_WITHOUT_LOGIN_CLASHES_SQL,
        "sync_moved_plan": sync.SYNC_MOVED_PLAN_SQL,
    }
