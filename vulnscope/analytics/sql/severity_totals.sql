SELECT unnest(['Critical', 'High', 'Medium', 'Low', 'Negligible', 'Unknown']) AS severity,
       unnest([1, 2, 3, 4, 5, 6]) AS severity_rank,
       unnest([
           sum(critical_count), sum(high_count), sum(medium_count),
           sum(low_count), sum(negligible_count), sum(unknown_count)
       ])::BIGINT AS match_count
FROM scan_metadata
