-- The number of findings of each audit.
SELECT audit, coalesce(n, 0)::BIGINT AS n_findings
FROM (
    SELECT 'audit_ranges' AS audit, sum(n_below + n_above) AS n FROM audit_ranges
    UNION ALL SELECT 'audit_extremes', count(*) FROM audit_extremes
    UNION ALL SELECT 'audit_yearly_jumps', count(*) FROM audit_yearly_jumps
    UNION ALL SELECT 'audit_null_zero', sum(n_null + n_zero) FROM audit_null_zero
    UNION ALL SELECT 'audit_coverage', count(*) FROM audit_coverage WHERE NOT complete
    UNION ALL SELECT 'reconcile_totals', count(*) FROM reconcile_totals WHERE NOT agrees
    UNION ALL SELECT 'reconcile_rows', sum(n_different) FROM reconcile_rows
    UNION ALL SELECT 'flag_summary', sum(n_flagged) FROM flag_summary
)
