-- For each version in use that has a fixable advisory, the lowest later fix that itself has none.
WITH numbered AS {{version_numbers}},
fixable AS (
    SELECT DISTINCT package_name, low.numbers AS low, high.numbers AS high, fixed_version
    FROM advisory_ranges
    LEFT JOIN numbered low ON low.version = nullif(introduced_version, '0')
    JOIN numbered high ON high.version = fixed_version
    WHERE coalesce(low.numbers < high.numbers, true)
),
clean AS (
    SELECT * FROM fixable fix
    ANTI JOIN fixable other ON other.package_name = fix.package_name
        AND coalesce(other.low, []) <= fix.high AND fix.high < other.high
),
in_use AS (
    SELECT package_name, package_version, numbers, count(DISTINCT image_id) AS images
    FROM image_vulnerabilities
    JOIN images USING (image_id)
    JOIN packages USING (package_id)
    JOIN numbered ON version = package_version
    GROUP BY ALL
),
affected AS (
    SELECT * FROM in_use
    SEMI JOIN fixable ON fixable.package_name = in_use.package_name
        AND coalesce(low, []) <= numbers AND numbers < high
)
SELECT package_name, package_version,
       first(fixed_version ORDER BY high, fixed_version DESC) AS patched_version, images
FROM affected
JOIN clean USING (package_name)
WHERE numbers < high
GROUP BY package_name, package_version, images
