WITH labelled AS (
    SELECT download_url, asset_id, lower(coalesce(nullif(tag_name, ''), release_title, '')) AS label
    FROM release_assets
    WHERE asset_name ILIKE '%.parquet'
    QUALIFY row_number() OVER (PARTITION BY download_url ORDER BY asset_id) = 1
), matched AS (
    SELECT *,
        regexp_extract(
            ' ' || regexp_replace(label, '[\pZ\t-\r\x85_-]+', ' ', 'g') || ' ',
            ' (\d{4}) ?(h1|h2) ?(financial|financials|metadata) ', ['year', 'half', 'kind']
        ) AS tag,
        regexp_extract(
            regexp_replace(' ' || label || ' ', '[^\pL\pN_]+', '  ', 'g'),
            ' (financial|financials|metadata) .* (\d{4}) .* (h1|h2) ', ['kind', 'year', 'half']
        ) AS title
    FROM labelled
)
SELECT download_url, asset_id,
    CASE
        WHEN if(tag.kind <> '', tag.kind, title.kind) = 'metadata' THEN 'metadata'
        WHEN tag.kind <> '' OR title.kind <> '' OR download_url ILIKE '%financ%' THEN 'financials'
        WHEN download_url ILIKE '%meta%' THEN 'metadata'
    END AS table_kind,
    try_cast(if(tag.kind <> '', tag.year, title.year) AS INT) AS store_year,
    nullif(upper(if(tag.kind <> '', tag.half, title.half)), '') AS store_half
FROM matched
