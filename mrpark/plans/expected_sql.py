"""Reference SQL (DuckDB dialect) stating what the table-level jobs return.

Each constant is a complete query over the input tables registered as views
under their own names.  The test suite runs them in DuckDB and compares the
rows with the Spark jobs of the same name; they are written independently of
the DataFrame code, straight from the definitions in the job docstrings.
"""

from __future__ import annotations

# Shared building blocks -----------------------------------------------------

_COUNT = "TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS BIGINT)"

_COUNTY_FRAME = f"""
county_frame AS (
  SELECT CASE WHEN length(fips) < 5 THEN lpad(fips, 5, '0') ELSE fips END AS county_fips,
         {_COUNT.format(c='total_vote')} AS total_vote,
         {_COUNT.format(c='dem_candidate')} AS a_vote,
         {_COUNT.format(c='rep_candidate')} AS b_vote
  FROM county_returns WHERE geographic_subtype = 'County'
),
county_shares AS (
  SELECT *, CAST(a_vote AS DOUBLE) / NULLIF(total_vote, 0) AS a_vote_frac,
            CAST(b_vote AS DOUBLE) / NULLIF(total_vote, 0) AS b_vote_frac
  FROM county_frame
),
state_sums AS (
  SELECT substr(county_fips, 1, 2) AS state_fips,
         CAST(CASE WHEN count(total_vote) = count(*) THEN sum(total_vote) END AS BIGINT) AS total_vote,
         CAST(CASE WHEN count(a_vote) = count(*) THEN sum(a_vote) END AS BIGINT) AS a_vote,
         CAST(CASE WHEN count(b_vote) = count(*) THEN sum(b_vote) END AS BIGINT) AS b_vote
  FROM county_frame GROUP BY 1
),
state_shares AS (
  SELECT *, CAST(a_vote AS DOUBLE) / NULLIF(total_vote, 0) AS a_vote_frac,
            CAST(b_vote AS DOUBLE) / NULLIF(total_vote, 0) AS b_vote_frac
  FROM state_sums
)"""

_AGE_BUCKET = """CASE WHEN {a} > 18 AND {a} <= 29 THEN '(18,29]' WHEN {a} > 29 AND {a} <= 44 THEN '(29,44]'
     WHEN {a} > 44 AND {a} <= 65 THEN '(44,65]' WHEN {a} > 65 THEN '(65,Inf]' END"""

_STATE_CODE = """
state_code AS (SELECT state, min(state_fips) AS state_fips FROM state_codes WHERE state IS NOT NULL GROUP BY state),
state_abbrev AS (SELECT state_fips, min(state) AS state FROM state_codes WHERE state_fips IS NOT NULL GROUP BY state_fips)"""

_TRIM = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"

_AREA = f"""
area_dim AS (
  SELECT t.fips, t.county, substr(t.fips, 1, 2) AS state_fips, substr(t.fips, 3, 3) AS county_fips,
         sa.state, sa.state || substr(t.fips, 3, 3) AS postal_fips
  FROM (SELECT DISTINCT {_TRIM.format(c='fips')} AS fips, county FROM area_counties) t
  LEFT JOIN state_abbrev sa ON sa.state_fips = substr(t.fips, 1, 2)
)"""

_SURVEY_FRAME = f"""
survey_frame AS (
  SELECT s.row_id, s.caseid, s.commonpostweight, CAST(s.CC20_410 = 2 AS INTEGER) AS voted_b,
         {_AGE_BUCKET.format(a='(2020 - s.birthyr)')} AS age_bucket,
         s.gender,
         CAST(CASE WHEN s.race IN (1, 2, 3, 4) THEN s.race WHEN s.race IN (5, 6, 7, 8) THEN 7
                   WHEN s.race IN (98, 99) THEN 9 END AS INTEGER) AS race,
         s.st AS state_fips, s.countyfips AS county_fips, c.pvi, c.z_average_income, c.region,
         cs.a_vote_frac AS a_vote_frac_county, ss.a_vote_frac AS a_vote_frac_state
  FROM (SELECT *, CASE WHEN length(CAST(inputstate AS VARCHAR)) < 2
                       THEN lpad(CAST(inputstate AS VARCHAR), 2, '0') ELSE CAST(inputstate AS VARCHAR) END AS st
        FROM survey_responses WHERE CC20_401 = 5 AND CC20_410 IN (1, 2)) s
  LEFT JOIN state_covariates c ON c.state_fips = s.st
  LEFT JOIN county_shares cs ON cs.county_fips = s.countyfips
  LEFT JOIN state_shares ss ON ss.state_fips = s.st
)"""

_VOTER_BASE = """
voter_base AS (
  SELECT v.lalvoterid, sc.state_fips, sc.state_fips || v.voters_fips AS county_fips,
         CAST(CASE WHEN v.voters_gender IS NULL THEN 9 WHEN v.voters_gender = 'F' THEN 2 ELSE 1 END AS INTEGER) AS gender,
         {age} AS age_bucket,
         CAST(CASE v.EthnicGroups_EthnicGroup1Desc WHEN 'European' THEN 1 WHEN 'Likely African-American' THEN 2
              WHEN 'Hispanic or Portuguese' THEN 3 WHEN 'East and South Asian' THEN 4 WHEN 'Other' THEN 7
              ELSE 8 END AS INTEGER) AS race
  FROM (SELECT DISTINCT * FROM voter_individuals WHERE general_2020 = 'Y') v
  LEFT JOIN state_code sc ON sc.state = v.state
)""".format(age=_AGE_BUCKET.format(a="v.voters_age"))

_VOTER_FRAME = """
voter_frame AS (
  SELECT b.lalvoterid, b.state_fips, b.county_fips, b.gender, b.age_bucket, b.race, c.pvi, c.z_average_income,
         c.region, cs.a_vote_frac AS a_vote_frac_county, cs.b_vote_frac AS b_vote_frac_county,
         ss.a_vote_frac AS a_vote_frac_state, ss.b_vote_frac AS b_vote_frac_state
  FROM voter_base b
  LEFT JOIN state_covariates c ON c.state_fips = b.state_fips
  LEFT JOIN county_shares cs ON cs.county_fips = b.county_fips
  LEFT JOIN state_shares ss ON ss.state_fips = b.state_fips
  WHERE b.age_bucket IS NOT NULL
)"""

_SPLIT = """
ranked AS (SELECT *, row_number() OVER (ORDER BY row_id, caseid) AS rk, count(*) OVER () AS n FROM survey_frame),
split AS (SELECT *, CASE WHEN rk <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM ranked),
holdout AS (
  SELECT row_id, caseid, commonpostweight, voted_b, age_bucket, gender, race, state_fips, county_fips, pvi,
         z_average_income, region, a_vote_frac_county, a_vote_frac_state
  FROM split WHERE split = 'test' AND row_id IS NOT NULL AND caseid IS NOT NULL AND commonpostweight IS NOT NULL
    AND voted_b IS NOT NULL AND age_bucket IS NOT NULL AND gender IS NOT NULL AND race IS NOT NULL
    AND state_fips IS NOT NULL AND county_fips IS NOT NULL AND pvi IS NOT NULL AND z_average_income IS NOT NULL
    AND region IS NOT NULL AND a_vote_frac_county IS NOT NULL AND a_vote_frac_state IS NOT NULL
),
baseline AS (
  SELECT h.caseid, cs.b_vote_frac AS score, h.voted_b AS label, h.commonpostweight AS w
  FROM holdout h LEFT JOIN county_shares cs ON cs.county_fips = h.county_fips
)"""

_INCOME_MAX = """CASE WHEN {b} IS NULL THEN NULL WHEN strpos({b}, '-') = 0 THEN CAST('infinity' AS DOUBLE)
     ELSE TRY_CAST(regexp_replace(split_part({b}, '-', 2), '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"""

# Queries --------------------------------------------------------------------

COUNTY_RETURNS_FRAME_SQL = f"WITH {_COUNTY_FRAME} SELECT * FROM county_shares"

STATE_RETURNS_SQL = f"WITH {_COUNTY_FRAME} SELECT * FROM state_shares"

STATE_COVARIATES_FRAME_SQL = "SELECT state_fips, z_average_income, pvi, region FROM state_covariates"

AREA_DIMENSION_SQL = f"WITH {_STATE_CODE}, {_AREA} SELECT * FROM area_dim"

SURVEY_FRAME_SQL = f"WITH {_COUNTY_FRAME}, {_SURVEY_FRAME} SELECT * FROM survey_frame"

VOTER_FRAME_SQL = f"WITH {_COUNTY_FRAME}, {_STATE_CODE}, {_VOTER_BASE}, {_VOTER_FRAME} SELECT * FROM voter_frame"

COUNTY_CODE_CROSSWALK_SQL = f"""
WITH raw AS (
  SELECT 'returns' AS source, fips AS raw FROM county_returns WHERE geographic_subtype = 'County'
  UNION ALL SELECT 'area', fips FROM area_counties
  UNION ALL SELECT 'survey', countyfips FROM survey_responses
), counted AS (SELECT source, raw, count(*) AS rows FROM raw WHERE raw IS NOT NULL GROUP BY 1, 2),
coded AS (SELECT *, {_TRIM.format(c='raw')} AS t FROM counted)
SELECT source, raw, CASE WHEN length(t) < 5 THEN lpad(t, 5, '0') ELSE t END AS code,
       regexp_full_match(CASE WHEN length(t) < 5 THEN lpad(t, 5, '0') ELSE t END, '[0-9]{{5}}') AS valid, rows
FROM coded"""

STATE_CROSSWALK_AUDIT_SQL = f"""
WITH {_STATE_CODE},
texts AS (SELECT 'individuals' AS source, state FROM voter_individuals
          UNION ALL SELECT 'households', state FROM voter_households),
counted AS (SELECT source, state, count(*) AS rows FROM texts GROUP BY 1, 2)
SELECT c.source, c.state, sc.state_fips, sa.state AS abbrev, c.rows
FROM counted c LEFT JOIN state_code sc ON sc.state = c.state LEFT JOIN state_abbrev sa ON sa.state_fips = sc.state_fips"""

AGE_BUCKET_COUNTS_SQL = f"""
SELECT state, {_AGE_BUCKET.format(a='voters_age')} AS age_bucket, count(*) AS rows,
       count(*) FILTER (WHERE general_2020 = 'Y') AS voted
FROM voter_individuals GROUP BY 1, 2"""

RACE_RECODE_COUNTS_SQL = """
SELECT 'survey' AS source, CAST(race AS VARCHAR) AS raw,
       CAST(CASE WHEN race IN (1, 2, 3, 4) THEN race WHEN race IN (5, 6, 7, 8) THEN 7
                 WHEN race IN (98, 99) THEN 9 END AS INTEGER) AS code, count(*) AS rows
FROM survey_responses GROUP BY race
UNION ALL
SELECT 'voter', EthnicGroups_EthnicGroup1Desc,
       CAST(CASE EthnicGroups_EthnicGroup1Desc WHEN 'European' THEN 1 WHEN 'Likely African-American' THEN 2
            WHEN 'Hispanic or Portuguese' THEN 3 WHEN 'East and South Asian' THEN 4 WHEN 'Other' THEN 7
            ELSE 8 END AS INTEGER), count(*)
FROM voter_individuals GROUP BY EthnicGroups_EthnicGroup1Desc"""

GENDER_RECODE_COUNTS_SQL = """
SELECT 'survey' AS source, CAST(gender AS VARCHAR) AS raw, CAST(gender AS INTEGER) AS code, count(*) AS rows
FROM survey_responses GROUP BY gender
UNION ALL
SELECT 'voter', voters_gender,
       CAST(CASE WHEN voters_gender IS NULL THEN 9 WHEN voters_gender = 'F' THEN 2 ELSE 1 END AS INTEGER), count(*)
FROM voter_individuals GROUP BY voters_gender"""

INCOME_BAND_PARSE_SQL = f"""
SELECT band, band IN ('', 'NA') AS missing,
       CASE WHEN band IN ('', 'NA') THEN NULL ELSE {_INCOME_MAX.format(b='band')} END AS max_income, rows
FROM (SELECT commercialdata_estimatedhhincome AS band, count(*) AS rows FROM voter_households
      WHERE commercialdata_estimatedhhincome IS NOT NULL GROUP BY 1)"""

COUNTY_TURNOUT_COUNTS_SQL = """
SELECT state, voters_fips, count(*) AS registered, count(*) FILTER (WHERE general_2020 = 'Y') AS voted
FROM (SELECT DISTINCT * FROM voter_individuals) GROUP BY 1, 2"""

_VOTED_COUNTY = f"""
{_STATE_CODE},
voted AS (
  SELECT v.*, sc.state_fips || v.voters_fips AS county_fips
  FROM (SELECT DISTINCT * FROM voter_individuals WHERE general_2020 = 'Y') v
  LEFT JOIN state_code sc ON sc.state = v.state
)"""

COUNTY_COVERAGE_SQL = f"""
WITH {_COUNTY_FRAME}, {_VOTED_COUNTY},
counts AS (SELECT county_fips, count(*) AS file_voted FROM voted WHERE county_fips IS NOT NULL GROUP BY 1),
ret AS (SELECT county_fips, total_vote FROM county_frame
        WHERE substr(county_fips, 1, 2) IN (
          SELECT sc.state_fips FROM voter_individuals v JOIN state_code sc ON sc.state = v.state))
SELECT coalesce(c.county_fips, r.county_fips) AS county_fips, CAST(coalesce(c.file_voted, 0) AS BIGINT) AS file_voted,
       r.total_vote, CAST(c.file_voted AS DOUBLE) / NULLIF(r.total_vote, 0) AS coverage
FROM counts c FULL OUTER JOIN ret r ON c.county_fips = r.county_fips"""

AGE18_VOTERS_EFFECT_SQL = f"""
WITH {_VOTED_COUNTY}
SELECT county_fips, count(*) AS voted, count(*) FILTER (WHERE voters_age = 18) AS age18,
       count(*) FILTER (WHERE voters_age IS NULL OR voters_age <= 18) AS no_bucket,
       CAST(count(*) FILTER (WHERE voters_age IS NULL OR voters_age <= 18) AS DOUBLE) / count(*) AS share_unscored
FROM voted WHERE county_fips IS NOT NULL GROUP BY 1"""

AREA_VOTERS_SQL = f"""
WITH {_STATE_CODE}, {_AREA}
SELECT * FROM voter_individuals v
WHERE v.state || v.voters_fips IN (SELECT postal_fips FROM area_dim WHERE postal_fips IS NOT NULL)"""

UNMATCHED_AREA_COUNTIES_SQL = f"""
WITH {_COUNTY_FRAME}, {_STATE_CODE}, {_AREA},
area AS (SELECT fips, min(county) AS county FROM area_dim GROUP BY fips),
vc AS (SELECT sc.state_fips || v.voters_fips AS fips, count(*) AS voters
       FROM voter_individuals v JOIN state_code sc ON sc.state = v.state GROUP BY 1),
j AS (SELECT a.fips, a.county, a.fips IN (SELECT county_fips FROM county_frame) AS has_returns,
             CAST(coalesce(vc.voters, 0) AS BIGINT) AS voters
      FROM area a LEFT JOIN vc ON vc.fips = a.fips)
SELECT * FROM j WHERE NOT has_returns OR voters = 0"""

RETURNS_STATE_ROWS_CHECK_SQL = f"""
WITH {_COUNTY_FRAME},
rep AS (SELECT CASE WHEN length(fips) < 2 THEN lpad(fips, 2, '0') ELSE fips END AS state_fips,
               {_COUNT.format(c='total_vote')} AS reported_total, {_COUNT.format(c='rep_candidate')} AS reported_b
        FROM county_returns WHERE geographic_subtype = 'State')
SELECT coalesce(r.state_fips, s.state_fips) AS state_fips, r.reported_total, s.total_vote AS county_total,
       r.reported_b, s.b_vote AS county_b,
       CASE WHEN r.reported_total IS NOT NULL AND s.total_vote IS NOT NULL AND r.reported_b IS NOT NULL
                 AND s.b_vote IS NOT NULL
            THEN r.reported_total = s.total_vote AND r.reported_b = s.b_vote END AS ok
FROM rep r FULL OUTER JOIN state_sums s ON r.state_fips = s.state_fips"""

RETURNS_VALIDATION_SQL = f"""
WITH t AS (
  SELECT CASE WHEN length(fips) < 5 THEN lpad(fips, 5, '0') ELSE fips END AS county_fips,
         total_vote AS t1, dem_candidate AS t2, rep_candidate AS t3,
         {_COUNT.format(c='total_vote')} AS n1, {_COUNT.format(c='dem_candidate')} AS n2,
         {_COUNT.format(c='rep_candidate')} AS n3
  FROM county_returns WHERE geographic_subtype = 'County'
), r AS (
  SELECT county_fips, list_filter([
    CASE WHEN (t1 IS NOT NULL AND t1 NOT IN ('', 'NA') AND n1 IS NULL)
           OR (t2 IS NOT NULL AND t2 NOT IN ('', 'NA') AND n2 IS NULL)
           OR (t3 IS NOT NULL AND t3 NOT IN ('', 'NA') AND n3 IS NULL) THEN 'unreadable' END,
    CASE WHEN t1 IS NULL OR t1 IN ('', 'NA') OR t2 IS NULL OR t2 IN ('', 'NA')
           OR t3 IS NULL OR t3 IN ('', 'NA') THEN 'missing' END,
    CASE WHEN coalesce(n2 + n3 > n1, false) THEN 'sum' END,
    CASE WHEN coalesce(n1 < 0, false) OR coalesce(n2 < 0, false) OR coalesce(n3 < 0, false) THEN 'negative' END
  ], lambda x: x IS NOT NULL) AS reasons FROM t
)
SELECT * FROM r WHERE len(reasons) > 0"""

SURVEY_VALIDATION_SQL = """
WITH r AS (
  SELECT caseid, list_filter([
    CASE WHEN countyfips IS NULL OR NOT regexp_full_match(countyfips, '[0-9]{5}') THEN 'county' END,
    CASE WHEN regexp_full_match(coalesce(countyfips, ''), '[0-9]{5}')
              AND substr(countyfips, 1, 2) <> CASE WHEN length(CAST(inputstate AS VARCHAR)) < 2
                   THEN lpad(CAST(inputstate AS VARCHAR), 2, '0') ELSE CAST(inputstate AS VARCHAR) END
         THEN 'county_state' END,
    CASE WHEN CC20_401 IS NOT NULL AND (commonpostweight IS NULL OR commonpostweight <= 0) THEN 'weight' END,
    CASE WHEN NOT coalesce(birthyr BETWEEN 1900 AND 2002, false) THEN 'birthyr' END,
    CASE WHEN NOT coalesce(gender IN (1, 2, 8, 9), false) THEN 'gender' END,
    CASE WHEN NOT coalesce(race BETWEEN 1 AND 8 OR race IN (98, 99), false) THEN 'race' END,
    CASE WHEN CC20_410 IS NOT NULL AND CC20_401 IS DISTINCT FROM 5 THEN 'choice' END
  ], lambda x: x IS NOT NULL) AS reasons FROM survey_responses
)
SELECT * FROM r WHERE len(reasons) > 0"""

VOTER_FILE_VALIDATION_SQL = """
WITH known AS (SELECT DISTINCT state FROM state_codes), r AS (
  SELECT v.lalvoterid, list_filter([
    CASE WHEN k.state IS NULL THEN 'state' END,
    CASE WHEN v.voters_fips IS NULL OR NOT regexp_full_match(v.voters_fips, '[0-9]{3}') THEN 'county' END,
    CASE WHEN v.general_2020 IS NOT NULL AND v.general_2020 <> 'Y' THEN 'turnout' END,
    CASE WHEN v.voters_gender IS NOT NULL AND v.voters_gender NOT IN ('F', 'M', 'U') THEN 'gender' END,
    CASE WHEN v.voters_age IS NULL OR v.voters_age NOT BETWEEN 18 AND 110 THEN 'age' END,
    CASE WHEN v.EthnicGroups_EthnicGroup1Desc IS NULL THEN 'ethnic' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM voter_individuals v LEFT JOIN known k ON k.state = v.state
)
SELECT * FROM r WHERE len(reasons) > 0"""

DUPLICATE_PERSON_AUDIT_SQL = """
SELECT 'individuals' AS source, lalvoterid, sum(n) AS rows, count(*) AS variants FROM (
  SELECT lalvoterid, state, voters_fips, general_2020, voters_gender, voters_age, EthnicGroups_EthnicGroup1Desc,
         count(*) AS n
  FROM voter_individuals GROUP BY ALL) GROUP BY lalvoterid HAVING sum(n) >= 2
UNION ALL
SELECT 'households', lalvoterid, sum(n), count(*) FROM (
  SELECT lalvoterid, state, voters_fips, general_2020, residence_families_householdid,
         commercialdata_estimatedhhincome, residence_families_hhcount, count(*) AS n
  FROM voter_households GROUP BY ALL) GROUP BY lalvoterid HAVING sum(n) >= 2"""

HOUSEHOLD_SIZE_AUDIT_SQL = """
WITH hh AS (
  SELECT state, residence_families_householdid,
         first(residence_families_hhcount ORDER BY row_id) AS supplied, count(DISTINCT lalvoterid) AS listed
  FROM voter_households WHERE residence_families_householdid IS NOT NULL GROUP BY 1, 2
)
SELECT state, count(*) AS households, count(*) FILTER (WHERE supplied IS NULL) AS null_size,
       count(*) FILTER (WHERE supplied = listed) AS equal, count(*) FILTER (WHERE supplied > listed) AS larger,
       count(*) FILTER (WHERE supplied < listed) AS smaller
FROM hh GROUP BY state"""

HOUSEHOLD_INCOME_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT state, residence_families_householdid,
         first(commercialdata_estimatedhhincome ORDER BY row_id) AS first_income,
         count(DISTINCT commercialdata_estimatedhhincome) AS bands,
         count(*) FILTER (WHERE commercialdata_estimatedhhincome IS NULL) AS null_members
  FROM voter_households WHERE residence_families_householdid IS NOT NULL GROUP BY 1, 2
) WHERE bands >= 2 OR (bands = 1 AND null_members >= 1)"""

NULL_HOUSEHOLD_MERGE_EFFECT_SQL = """
WITH hh AS (
  SELECT state, residence_families_householdid AS hid, count(*) AS n,
         first(commercialdata_estimatedhhincome ORDER BY row_id) AS fi
  FROM voter_households GROUP BY 1, 2
)
SELECT state, CAST(sum(n) AS BIGINT) AS members, CAST(coalesce(sum(n) FILTER (WHERE hid IS NULL), 0) AS BIGINT) AS null_id_members,
       CAST(max(n) FILTER (WHERE hid IS NOT NULL) AS BIGINT) AS largest_household,
       max(fi) FILTER (WHERE hid IS NULL) AS merged_income
FROM hh GROUP BY state"""

POSTSTRAT_CELLS_SQL = f"""
WITH {_COUNTY_FRAME}, {_STATE_CODE}, {_VOTER_BASE}, {_VOTER_FRAME}
SELECT race, age_bucket, gender, pvi, z_average_income, a_vote_frac_state, a_vote_frac_county, state_fips, region,
       county_fips, count(*) AS n
FROM voter_frame GROUP BY ALL"""

POSTSTRAT_CELLS_REDUCED_SQL = f"""
WITH {_COUNTY_FRAME}, {_STATE_CODE}, {_VOTER_BASE}, {_VOTER_FRAME}
SELECT county_fips, race, age_bucket, gender, count(*) AS n FROM voter_frame GROUP BY ALL"""

_CELLS = """
cells AS (
  SELECT state_fips, county_fips, region, gender, race, age_bucket, pvi, z_average_income, a_vote_frac_state,
         a_vote_frac_county, count(*) AS n, sum(commonpostweight) AS sum_w, sum(commonpostweight * voted_b) AS sum_wy
  FROM survey_frame
  WHERE commonpostweight IS NOT NULL AND pvi IS NOT NULL AND z_average_income IS NOT NULL AND region IS NOT NULL
    AND state_fips IS NOT NULL AND county_fips IS NOT NULL AND gender IS NOT NULL AND race IS NOT NULL
    AND age_bucket IS NOT NULL AND a_vote_frac_state IS NOT NULL AND a_vote_frac_county IS NOT NULL
  GROUP BY ALL
)"""

SURVEY_CELL_SUMS_SQL = f"WITH {_COUNTY_FRAME}, {_SURVEY_FRAME}, {_CELLS} SELECT * FROM cells"

DESIGN_MATRIX_SQL = f"""
WITH {_COUNTY_FRAME}, {_SURVEY_FRAME}, {_CELLS}
SELECT state_fips, county_fips, region, gender, race, age_bucket, e.term, e.level, e.x FROM cells,
  (SELECT unnest([
     {{'term': 'intercept', 'level': '', 'x': 1.0}},
     {{'term': 'pvi', 'level': '', 'x': pvi}},
     {{'term': 'z_average_income', 'level': '', 'x': z_average_income}},
     {{'term': 'state', 'level': state_fips, 'x': 1.0}},
     {{'term': 'state_slope', 'level': state_fips, 'x': a_vote_frac_state}},
     {{'term': 'region', 'level': region, 'x': 1.0}},
     {{'term': 'region_slope', 'level': region, 'x': a_vote_frac_state}},
     {{'term': 'county', 'level': county_fips, 'x': 1.0}},
     {{'term': 'county_slope', 'level': county_fips, 'x': a_vote_frac_county}},
     {{'term': 'state_gender', 'level': state_fips || ':' || CAST(gender AS VARCHAR), 'x': 1.0}},
     {{'term': 'state_race', 'level': state_fips || ':' || CAST(race AS VARCHAR), 'x': 1.0}},
     {{'term': 'state_age', 'level': state_fips || ':' || age_bucket, 'x': 1.0}},
     {{'term': 'region_gender', 'level': region || ':' || CAST(gender AS VARCHAR), 'x': 1.0}},
     {{'term': 'region_race', 'level': region || ':' || CAST(race AS VARCHAR), 'x': 1.0}},
     {{'term': 'region_age', 'level': region || ':' || age_bucket, 'x': 1.0}},
     {{'term': 'gender_race', 'level': CAST(gender AS VARCHAR) || ':' || CAST(race AS VARCHAR), 'x': 1.0}},
     {{'term': 'race_age', 'level': CAST(race AS VARCHAR) || ':' || age_bucket, 'x': 1.0}},
     {{'term': 'gender_age', 'level': CAST(gender AS VARCHAR) || ':' || age_bucket, 'x': 1.0}}
  ]) AS e)"""

SURVEY_ORDERED_SPLIT_SQL = f"WITH {_COUNTY_FRAME}, {_SURVEY_FRAME}, {_SPLIT} SELECT caseid, row_id, split FROM split"

HOLDOUT_COMPLETE_CASES_SQL = f"WITH {_COUNTY_FRAME}, {_SURVEY_FRAME}, {_SPLIT} SELECT * FROM holdout"

ROC_CURVE_COUNTY_SHARE_SQL = f"""
WITH {_COUNTY_FRAME}, {_SURVEY_FRAME}, {_SPLIT},
b AS (SELECT * FROM baseline WHERE score IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM b),
s AS (SELECT DISTINCT score FROM b)
SELECT s.score AS threshold,
       CAST((SELECT count(*) FROM b WHERE label = 0 AND b.score >= s.score) AS DOUBLE) / NULLIF(tot.n, 0) AS fpr,
       CAST((SELECT count(*) FROM b WHERE label = 1 AND b.score >= s.score) AS DOUBLE) / NULLIF(tot.p, 0) AS tpr
FROM s, tot
UNION ALL
SELECT CAST('infinity' AS DOUBLE), CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM tot"""

_PAIRS = """
b AS (SELECT * FROM baseline WHERE score IS NOT NULL),
pairs AS (
  SELECT sum(p.{w} * q.{w} * CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS s
  FROM b p JOIN b q ON p.label = 1 AND q.label = 0
),
tot AS (SELECT sum(CASE WHEN label = 1 THEN {w} ELSE 0 END) AS wp, sum(CASE WHEN label = 0 THEN {w} ELSE 0 END) AS wn
        FROM b)"""

ROC_AUC_COUNTY_SHARE_SQL = f"""
WITH {_COUNTY_FRAME}, {_SURVEY_FRAME}, {_SPLIT}, {_PAIRS.format(w='one')}
SELECT CASE WHEN wp > 0 AND wn > 0 THEN pairs.s / (wp * wn) END AS auc,
       CAST(wp AS BIGINT) AS n_pos, CAST(wn AS BIGINT) AS n_neg
FROM pairs, tot""".replace("FROM baseline WHERE", "FROM (SELECT *, 1.0 AS one FROM baseline) WHERE")

WEIGHTED_ROC_AUC_SQL = f"""
WITH {_COUNTY_FRAME}, {_SURVEY_FRAME}, {_SPLIT}, {_PAIRS.format(w='w')}
SELECT CASE WHEN wp > 0 AND wn > 0 THEN pairs.s / (wp * wn) END AS auc, wp AS w_pos, wn AS w_neg
FROM pairs, tot"""

SURVEY_WEIGHTED_STATE_SHARE_SQL = f"""
WITH {_COUNTY_FRAME}, {_SURVEY_FRAME}
SELECT f.state_fips, count(*) AS n, sum(commonpostweight * voted_b) / NULLIF(sum(commonpostweight), 0) AS weighted_share,
       any_value(CAST(s.b_vote AS DOUBLE) / NULLIF(s.a_vote + s.b_vote, 0)) AS official_share
FROM survey_frame f LEFT JOIN state_shares s ON s.state_fips = f.state_fips
WHERE commonpostweight IS NOT NULL GROUP BY f.state_fips"""

DIRECT_VS_OFFICIAL_COUNTY_SHARE_SQL = f"""
WITH {_COUNTY_FRAME}, {_SURVEY_FRAME},
est AS (SELECT county_fips, count(*) AS n,
               sum(commonpostweight * voted_b) / NULLIF(sum(commonpostweight), 0) AS direct_share
        FROM survey_frame WHERE commonpostweight IS NOT NULL AND county_fips IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 30)
SELECT e.county_fips, e.n, e.direct_share, CAST(c.b_vote AS DOUBLE) / NULLIF(c.a_vote + c.b_vote, 0) AS official_share,
       abs(e.direct_share - CAST(c.b_vote AS DOUBLE) / NULLIF(c.a_vote + c.b_vote, 0)) AS abs_error
FROM est e LEFT JOIN county_shares c ON c.county_fips = e.county_fips"""

_AUDIT = """
SELECT '{name}' AS join_name, CAST(count(*) AS BIGINT) AS left_rows,
       CAST(count(*) FILTER (WHERE r.k IS NOT NULL) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE r.k IS NULL) AS BIGINT) AS left_only_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {rk} AS k FROM {right} WHERE {rk} IS NOT NULL) x
        WHERE x.k NOT IN (SELECT {lk} FROM voter_base WHERE {lk} IS NOT NULL)) AS right_only_keys,
       CAST(sum(coalesce(r.c, 1)) AS BIGINT) AS output_rows
FROM voter_base l LEFT JOIN (SELECT {rk} AS k, count(*) AS c FROM {right} GROUP BY 1) r ON r.k = l.{lk}"""

JOIN_AUDIT_VOTER_DIMENSIONS_SQL = f"""
WITH {_COUNTY_FRAME}, {_STATE_CODE}, {_VOTER_BASE}
{_AUDIT.format(name='state_covariates', rk='state_fips', right='state_covariates', lk='state_fips')}
UNION ALL {_AUDIT.format(name='county_returns', rk='county_fips', right='county_frame', lk='county_fips')}
UNION ALL {_AUDIT.format(name='state_returns', rk='state_fips', right='state_sums', lk='state_fips')}"""

_LEVELS = """
SELECT e.term, e.level, {w} AS w FROM {src},
  (SELECT unnest([
     {{'term': 'state', 'level': state_fips}}, {{'term': 'state_slope', 'level': state_fips}},
     {{'term': 'region', 'level': region}}, {{'term': 'region_slope', 'level': region}},
     {{'term': 'county', 'level': county_fips}}, {{'term': 'county_slope', 'level': county_fips}},
     {{'term': 'state_gender', 'level': state_fips || ':' || CAST(gender AS VARCHAR)}},
     {{'term': 'state_race', 'level': state_fips || ':' || CAST(race AS VARCHAR)}},
     {{'term': 'state_age', 'level': state_fips || ':' || age_bucket}},
     {{'term': 'region_gender', 'level': region || ':' || CAST(gender AS VARCHAR)}},
     {{'term': 'region_race', 'level': region || ':' || CAST(race AS VARCHAR)}},
     {{'term': 'region_age', 'level': region || ':' || age_bucket}},
     {{'term': 'gender_race', 'level': CAST(gender AS VARCHAR) || ':' || CAST(race AS VARCHAR)}},
     {{'term': 'race_age', 'level': CAST(race AS VARCHAR) || ':' || age_bucket}},
     {{'term': 'gender_age', 'level': CAST(gender AS VARCHAR) || ':' || age_bucket}}
  ]) AS e)"""

UNSEEN_LEVELS_REPORT_SQL = f"""
WITH {_COUNTY_FRAME}, {_STATE_CODE}, {_VOTER_BASE}, {_VOTER_FRAME}, {_SURVEY_FRAME}, {_CELLS},
vl AS ({_LEVELS.format(w='1', src='voter_frame')}),
sl AS ({_LEVELS.format(w='1', src='cells')})
SELECT term, level, count(*) AS voters FROM vl
WHERE level IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sl WHERE sl.term = vl.term AND sl.level = vl.level)
GROUP BY 1, 2"""

VOTER_FILE_TO_TABLE_SQL = "SELECT DISTINCT * FROM voter_individuals"

EXPECTED_SQL = {
    "area_dimension": AREA_DIMENSION_SQL,
    "county_returns_frame": COUNTY_RETURNS_FRAME_SQL,
    "state_returns": STATE_RETURNS_SQL,
    "state_covariates_frame": STATE_COVARIATES_FRAME_SQL,
    "survey_frame": SURVEY_FRAME_SQL,
    "voter_frame": VOTER_FRAME_SQL,
    "county_code_crosswalk": COUNTY_CODE_CROSSWALK_SQL,
    "state_crosswalk_audit": STATE_CROSSWALK_AUDIT_SQL,
    "age_bucket_counts": AGE_BUCKET_COUNTS_SQL,
    "race_recode_counts": RACE_RECODE_COUNTS_SQL,
    "gender_recode_counts": GENDER_RECODE_COUNTS_SQL,
    "income_band_parse": INCOME_BAND_PARSE_SQL,
    "county_turnout_counts": COUNTY_TURNOUT_COUNTS_SQL,
    "county_coverage": COUNTY_COVERAGE_SQL,
    "age18_voters_effect": AGE18_VOTERS_EFFECT_SQL,
    "area_voters": AREA_VOTERS_SQL,
    "unmatched_area_counties": UNMATCHED_AREA_COUNTIES_SQL,
    "returns_state_rows_check": RETURNS_STATE_ROWS_CHECK_SQL,
    "returns_validation": RETURNS_VALIDATION_SQL,
    "survey_validation": SURVEY_VALIDATION_SQL,
    "voter_file_validation": VOTER_FILE_VALIDATION_SQL,
    "duplicate_person_audit": DUPLICATE_PERSON_AUDIT_SQL,
    "household_size_audit": HOUSEHOLD_SIZE_AUDIT_SQL,
    "household_income_conflicts": HOUSEHOLD_INCOME_CONFLICTS_SQL,
    "null_household_merge_effect": NULL_HOUSEHOLD_MERGE_EFFECT_SQL,
    "poststrat_cells": POSTSTRAT_CELLS_SQL,
    "poststrat_cells_reduced": POSTSTRAT_CELLS_REDUCED_SQL,
    "survey_cell_sums": SURVEY_CELL_SUMS_SQL,
    "design_matrix": DESIGN_MATRIX_SQL,
    "survey_ordered_split": SURVEY_ORDERED_SPLIT_SQL,
    "holdout_complete_cases": HOLDOUT_COMPLETE_CASES_SQL,
    "roc_curve_county_share": ROC_CURVE_COUNTY_SHARE_SQL,
    "roc_auc_county_share": ROC_AUC_COUNTY_SHARE_SQL,
    "weighted_roc_auc": WEIGHTED_ROC_AUC_SQL,
    "survey_weighted_state_share": SURVEY_WEIGHTED_STATE_SHARE_SQL,
    "direct_vs_official_county_share": DIRECT_VS_OFFICIAL_COUNTY_SHARE_SQL,
    "join_audit_voter_dimensions": JOIN_AUDIT_VOTER_DIMENSIONS_SQL,
    "unseen_levels_report": UNSEEN_LEVELS_REPORT_SQL,
    "voter_file_to_table": VOTER_FILE_TO_TABLE_SQL,
}
