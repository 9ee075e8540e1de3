-- Every version as a list that sorts as it does: the epoch, then numbers, -2 for a tilde, and
-- -1 for the end.
SELECT version,
       [if(part = '~', '-2', part)::HUGEINT FOR part IN regexp_extract_all(
           if(regexp_matches(version, '^[0-9]+:'), '', '0:') || version, '[0-9]+|~'
       )] || [-1::HUGEINT] AS numbers
FROM (
    SELECT package_version AS version FROM packages
    UNION SELECT introduced_version FROM advisory_ranges
    UNION SELECT fixed_version FROM advisory_ranges
)
