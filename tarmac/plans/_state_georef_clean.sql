-- State list renamed and typed; area_type dropped.
SELECT
    CASE WHEN regexp_full_match(trim(geo_point), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_extract(trim(geo_point), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(geo_point), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END AS geo_point,
    geo_shape,
    CASE WHEN regexp_full_match(trim(ref_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_extract(trim(ref_year), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(ref_year), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END AS georef_year,
    CASE WHEN regexp_full_match(trim(official_code_state), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_extract(trim(official_code_state), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(official_code_state), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END AS "OCS",
    official_name_state AS "ONS",
    iso_3166_3_area_code AS iso_3166_3_ac,
    usps_state_code AS state,
    state_fips_code AS "FIPS",
    CASE WHEN regexp_full_match(trim(state_gnis_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_extract(trim(state_gnis_code), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(state_gnis_code), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END AS "GNIS"
FROM state_georef
