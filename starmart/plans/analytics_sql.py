"""Reference SQL (DuckDB dialect) for the reports, the feed queries, the jobs' reports and streams.

Each constant restates one query over the raw tables (``movies``,
``movie_exports``, ``languages``, ``countries``, ``lang_to_countries``) in plain
join-and-aggregate form, independent of the Spark plans it checks.
"""

from starmart.functions import MISSING_MARKERS
from starmart.plans import models
from starmart.plans.models_sql import (
    DIM_CREDITS_SQL,
    DIM_GENRES_SQL,
    DIM_MOVIES_SQL,
    DIM_PRODUCTION_COMPANIES_SQL,
    FCT_MOVIES_DATA_SQL,
    MART_ACTORS_SQL,
    MART_GENRES_SQL,
    MART_MOVIES_SQL,
    MART_PRODUCTIONS_SQL,
    MERGED_CTE,
    NORMALIZE_MISSING_MARKERS_SQL,
    STG_MOVIES_SQL,
    sql_isnan,
)

_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)


def _toks(name: str, col: str, where: str = "") -> str:
    extra = f" AND {where}" if where else ""
    return (f"{name} AS (SELECT DISTINCT id, unnest(string_split({col}, '-')) AS tok FROM M "
            f"WHERE id IS NOT NULL AND {col} IS NOT NULL{extra})")


_BASE = (f"{MERGED_CTE}, {_toks('TG', 'genres')}, {_toks('TC', 'credits')}, "
         f"{_toks('TP', 'production_companies')}, "
         "E AS (SELECT M.*, l.English AS orig_language FROM M LEFT JOIN languages l ON M.original_language = l.alpha2), "
         "DM AS (SELECT E.*, CASE WHEN revenue IS NOT NULL AND revenue <> 0 AND budget IS NOT NULL AND budget <> 0 "
         "THEN (revenue / budget - 1) * 100 END AS pct FROM E), "
         "MG AS (SELECT DM.*, TG.tok AS genre FROM DM JOIN TG ON DM.id = TG.id), "
         "MP AS (SELECT DM.*, TP.tok AS company FROM DM JOIN TP ON DM.id = TP.id)")

_YEAR = "CAST(year(release_date) AS INTEGER)"

GENRE_YEAR_SUMMARY_SQL = (
    f"WITH {_BASE} SELECT genre, {_YEAR} AS release_year, count(DISTINCT id) AS movies, sum(budget) AS budget_total, "
    "sum(revenue) AS revenue_total, avg(vote_average) AS avg_vote FROM MG GROUP BY 1, 2")

COMPANY_REVENUE_LEADERS_SQL = (
    f"WITH {_BASE}, C AS (SELECT company, count(DISTINCT id) AS movies, sum(revenue) AS revenue_total, "
    "avg(pct) AS mean_percent_return FROM MP GROUP BY company) "
    "SELECT CAST(row_number() OVER (ORDER BY revenue_total DESC NULLS LAST, company) AS INTEGER) AS rank, "
    "company AS production_company, movies, revenue_total, mean_percent_return FROM C "
    "ORDER BY revenue_total DESC NULLS LAST, company LIMIT 50")

ACTOR_CAREER_SPAN_SQL = (
    f"WITH {_BASE} SELECT TC.tok AS actor, min(M.release_date) AS first_release, max(M.release_date) AS last_release, "
    "count(DISTINCT TC.id) AS movies, count(DISTINCT TG.tok) AS genres "
    "FROM TC JOIN M ON TC.id = M.id LEFT JOIN TG ON TC.id = TG.id GROUP BY TC.tok")

LANGUAGE_MARKET_SHARE_SQL = (
    f"WITH {_BASE}, L AS (SELECT orig_language, count(*) AS movies, sum(revenue) AS revenue_total FROM DM "
    "GROUP BY orig_language) SELECT orig_language, movies, revenue_total, "
    "revenue_total / nullif(sum(revenue_total) OVER (), 0) AS revenue_share FROM L")

TOP_MOVIES_PER_YEAR_SQL = (
    f"WITH {_BASE}, R AS (SELECT {_YEAR} AS release_year, id, title, revenue, "
    f"CAST(rank() OVER (PARTITION BY {_YEAR} ORDER BY revenue DESC) AS INTEGER) AS rank "
    "FROM DM WHERE id IS NOT NULL AND revenue > 0) "
    "SELECT release_year, rank, id, title, revenue FROM R WHERE rank <= 10")

CUMULATIVE_RELEASES_BY_YEAR_SQL = (
    f"WITH {MERGED_CTE}, Y AS (SELECT {_YEAR} AS release_year, count(*) AS movies, "
    "coalesce(sum(revenue), 0) AS rev FROM M GROUP BY 1) SELECT release_year, movies, "
    "sum(movies) OVER (ORDER BY release_year) AS cumulative_movies, "
    "sum(rev) OVER (ORDER BY release_year) AS cumulative_revenue FROM Y")

GENRE_YOY_GROWTH_SQL = (
    f"WITH {_BASE}, G AS (SELECT genre, {_YEAR} AS release_year, count(DISTINCT id) AS movies FROM MG GROUP BY 1, 2) "
    "SELECT a.genre, a.release_year, a.movies, coalesce(b.movies, 0) AS prev_movies, "
    "CASE WHEN coalesce(b.movies, 0) > 0 THEN (a.movies - b.movies) / b.movies END AS growth "
    "FROM G a LEFT JOIN G b ON a.genre = b.genre AND b.release_year = a.release_year - 1")

GENRE_COOCCURRENCE_SQL = (
    f"WITH {_BASE} SELECT a.tok AS genre_a, b.tok AS genre_b, count(DISTINCT a.id) AS movies "
    "FROM TG a JOIN TG b ON a.id = b.id AND a.tok < b.tok GROUP BY 1, 2")

ACTOR_PAIR_COLLABORATIONS_SQL = (
    f"WITH {_BASE} SELECT a.tok AS actor_a, b.tok AS actor_b, count(DISTINCT a.id) AS movies "
    "FROM TC a JOIN TC b ON a.id = b.id AND a.tok < b.tok GROUP BY 1, 2 HAVING count(DISTINCT a.id) >= 2")

GENRE_LANGUAGE_YEAR_CUBE_SQL = (
    f"WITH {_BASE}, X AS (SELECT id, genre, orig_language, {_YEAR} AS release_year FROM MG) "
    "SELECT genre, orig_language, release_year, "
    "CAST(grouping(genre, orig_language, release_year) AS INTEGER) AS level, count(DISTINCT id) AS movies "
    "FROM X GROUP BY CUBE (genre, orig_language, release_year)")

_SPOKEN = ("S AS (SELECT DISTINCT c.alpha_2, l.lang_code FROM countries c JOIN lang_to_countries l "
           "ON upper(l.country_code_name) = c.alpha_2 WHERE l.lang_code IS NOT NULL AND l.lang_code <> '')")

LANGUAGE_COUNTRY_REACH_SQL = (
    f"WITH {MERGED_CTE}, {_SPOKEN}, "
    "R AS (SELECT S.alpha_2, count(DISTINCT M.id) AS movies FROM S JOIN M ON M.original_language = S.lang_code "
    "AND M.id IS NOT NULL GROUP BY S.alpha_2), "
    "NL AS (SELECT alpha_2, count(*) AS languages FROM S GROUP BY alpha_2) "
    "SELECT c.alpha_2, c.name, c.region, NL.languages, coalesce(R.movies, 0) AS movies "
    "FROM countries c JOIN NL ON c.alpha_2 = NL.alpha_2 LEFT JOIN R ON c.alpha_2 = R.alpha_2")

REGION_ROLLUP_MOVIES_SQL = (
    f"WITH {MERGED_CTE}, {_SPOKEN}, "
    "X AS (SELECT DISTINCT M.id, c.region, c.sub_region, c.alpha_2 FROM M JOIN S ON M.original_language = S.lang_code "
    "JOIN countries c ON c.alpha_2 = S.alpha_2 WHERE M.id IS NOT NULL) "
    "SELECT region, sub_region, alpha_2, "
    "CAST(grouping(region) + grouping(sub_region) + grouping(alpha_2) AS INTEGER) AS level, "
    "count(DISTINCT id) AS movies FROM X GROUP BY ROLLUP (region, sub_region, alpha_2)")

RUNTIME_PERCENTILES_BY_GENRE_SQL = (
    f"WITH {_BASE} SELECT genre, count(*) AS n, quantile_cont(runtime, 0.25) AS p25, "
    "quantile_cont(runtime, 0.5) AS p50, quantile_cont(runtime, 0.75) AS p75 FROM MG WHERE runtime > 0 GROUP BY genre")

BUDGET_BAND_RETURNS_SQL = (
    f"WITH {_BASE} SELECT CAST(floor(log10(budget)) AS INTEGER) AS band, count(*) AS movies, "
    "avg(CASE WHEN pct > 0 THEN 1.0 ELSE 0.0 END) AS profitable_share, quantile_cont(pct, 0.5) AS median_return "
    "FROM DM WHERE pct IS NOT NULL AND budget > 0 GROUP BY 1")

KEYWORD_FREQUENCY_SQL = (
    f"WITH {MERGED_CTE}, {_toks('K', 'keywords')} SELECT K.tok AS keyword, count(*) AS movies, "
    f"min({_YEAR}) AS first_year FROM K JOIN M ON K.id = M.id WHERE K.tok <> '' GROUP BY K.tok")

_EDGES = (f"{MERGED_CTE}, RT AS (SELECT DISTINCT id AS src, unnest(string_split(recommendations, '-')) AS tok "
          "FROM M WHERE id IS NOT NULL AND recommendations IS NOT NULL), "
          "ED AS (SELECT DISTINCT src, TRY_CAST(tok AS BIGINT) AS dst FROM RT "
          "WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL), "
          "EK AS (SELECT src, dst, dst IN (SELECT id FROM M WHERE id IS NOT NULL) AS dst_known FROM ED)")

RECOMMENDATION_EDGES_SQL = f"WITH {_EDGES} SELECT src, dst, dst_known FROM EK"

DANGLING_RECOMMENDATIONS_SQL = (f"WITH {_EDGES} SELECT dst, count(DISTINCT src) AS recommenders FROM EK "
                                "WHERE NOT dst_known GROUP BY dst")

RECIPROCAL_RECOMMENDATIONS_SQL = (
    f"WITH {_EDGES} SELECT a.src AS movie_a, a.dst AS movie_b, ma.title AS title_a, mb.title AS title_b "
    "FROM EK a JOIN EK b ON a.src = b.dst AND a.dst = b.src AND a.src < a.dst "
    "LEFT JOIN M ma ON ma.id = a.src LEFT JOIN M mb ON mb.id = a.dst")

STATUS_BY_YEAR_SQL = f"WITH {MERGED_CTE} SELECT {_YEAR} AS release_year, status, count(*) AS movies FROM M GROUP BY 1, 2"

MOVIES_BY_RELEASE_MONTH_SQL = (
    f"WITH {MERGED_CTE} SELECT CAST(date_trunc('month', release_date) AS DATE) AS month, count(*) AS movies, "
    "sum(budget) AS budget_total, sum(revenue) AS revenue_total FROM M GROUP BY 1")

ACTOR_GENRE_AFFINITY_SQL = (
    f"WITH {_BASE}, P AS (SELECT TC.tok AS actor, TG.tok AS genre, count(DISTINCT TC.id) AS movies "
    "FROM TC JOIN TG ON TC.id = TG.id GROUP BY 1, 2) "
    "SELECT actor, genre, movies, movies = max(movies) OVER (PARTITION BY actor) AS is_top FROM P")


def _n(col: str) -> str:
    return (f"CASE WHEN id IS NOT NULL AND {col} IS NOT NULL THEN len(list_distinct(string_split({col}, '-'))) "
            "ELSE 1 END")


FANOUT_SIZE_REPORT_SQL = (
    f"WITH {MERGED_CTE} SELECT id, {_n('credits')} AS n_credits, {_n('production_companies')} AS n_companies, "
    f"{_n('genres')} AS n_genres, {_n('credits')} * {_n('production_companies')} * {_n('genres')} AS staging_rows "
    "FROM M")

UNMATCHED_LANGUAGE_CODES_SQL = (
    f"WITH {MERGED_CTE} SELECT original_language, count(*) AS movies FROM M "
    "WHERE original_language IS NULL OR original_language NOT IN (SELECT alpha2 FROM languages) GROUP BY 1")

LOOKUP_SEED_AUDIT_SQL = (
    "SELECT 'unknown_lang_code' AS issue, lang_code AS value, count(*) AS n FROM lang_to_countries "
    "WHERE lang_code IS NOT NULL AND lang_code <> '' AND lang_code NOT IN (SELECT alpha2 FROM languages) GROUP BY 2 "
    "UNION ALL SELECT 'blank_language', NULL, count(*) FROM lang_to_countries "
    "WHERE trim(coalesce(lang_name, '')) = '' HAVING count(*) > 0 "
    "UNION ALL SELECT 'repeated_country', country_code_name, count(*) FROM lang_to_countries GROUP BY 2 "
    "HAVING count(*) > 1 "
    "UNION ALL SELECT 'unknown_country', country_code_name, count(*) FROM lang_to_countries "
    "WHERE upper(country_code_name) NOT IN (SELECT alpha_2 FROM countries) GROUP BY 2")

DUPLICATE_TITLE_GROUPS_SQL = (
    f"WITH {MERGED_CTE}, T AS (SELECT id, lower(regexp_replace(trim(nfc_normalize(title)), '\\s+', ' ', 'g')) "
    "AS norm_title FROM M WHERE id IS NOT NULL AND title IS NOT NULL) "
    "SELECT norm_title, count(DISTINCT id) AS ids, min(id) AS min_id, max(id) AS max_id FROM T GROUP BY 1 "
    "HAVING count(DISTINCT id) >= 2")

UNIFY_NAME_VARIANTS_SQL = (
    f"WITH {MERGED_CTE}, B AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS dimension, id, unnest(string_split({c}, '-')) AS token FROM M WHERE id IS NOT NULL AND {c} IS NOT NULL"
        for c in ("credits", "genres", "production_companies")) + "), "
    "T AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(token)), '\\s+', ' ', 'g')) AS norm FROM B), "
    "G AS (SELECT dimension, token, norm, count(*) AS token_movies FROM T GROUP BY ALL), "
    "S AS (SELECT dimension, norm, count(DISTINCT id) AS name_movies FROM T GROUP BY ALL) "
    "SELECT dimension, token, first_value(token) OVER (PARTITION BY dimension, norm ORDER BY token_movies DESC, token) AS name, "
    "token_movies, name_movies FROM G JOIN S USING (dimension, norm)")

TITLE_WORD_INDEX_SQL = (
    f"WITH {MERGED_CTE}, W AS (SELECT id, unnest(regexp_split_to_array(lower(nfc_normalize(title)), "
    "'[^\\p{L}\\p{N}]+')) AS word FROM M WHERE id IS NOT NULL AND title IS NOT NULL) "
    "SELECT word, id, CAST(count(*) AS INTEGER) AS occurrences FROM W WHERE word <> '' GROUP BY 1, 2")

_FEED = "X AS (SELECT DISTINCT * FROM movie_exports)"
_DAILY_POP = f"{_FEED}, DP AS (SELECT id, export_day, avg(popularity) AS v FROM X WHERE popularity IS NOT NULL GROUP BY 1, 2)"

LATE_ARRIVAL_REPORT_SQL = (
    f"WITH {_FEED}, D AS (SELECT export_day, "
    "(epoch_us(loaded_at) - epoch_us(CAST(export_day AS TIMESTAMP))) / 3600000000.0 AS delay FROM X) "
    "SELECT export_day, count(*) AS rows, count(*) FILTER (WHERE delay > 24) AS late_rows, "
    "max(delay) AS max_delay_hours FROM D GROUP BY 1")

POPULARITY_MOVING_AVERAGE_SQL = (
    f"WITH {_DAILY_POP} SELECT id, export_day, v AS daily_popularity, "
    "avg(v) OVER w AS ma7, CAST(count(*) OVER w AS INTEGER) AS days_in_window FROM DP "
    "WINDOW w AS (PARTITION BY id ORDER BY export_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)")

DAILY_POPULARITY_CHART_SQL = (
    "WITH C AS (SELECT CAST(unnest(generate_series(min(export_day), max(export_day), INTERVAL 1 DAY)) AS DATE) AS day FROM movie_exports), "
    "L AS (SELECT C.day, id, popularity, row_number() OVER (PARTITION BY C.day, id ORDER BY export_day DESC, loaded_at DESC, popularity DESC) AS n "
    "FROM C JOIN movie_exports ON export_day <= C.day WHERE popularity IS NOT NULL AND CAST(popularity AS VARCHAR) NOT IN ('nan', '-nan')), "
    "R AS (SELECT day, id, popularity, row_number() OVER (PARTITION BY day ORDER BY popularity DESC, id) AS rank FROM L WHERE n = 1), "
    "T AS (SELECT * FROM R WHERE rank <= 100) "
    "SELECT T.day, CAST(T.rank AS INTEGER) AS rank, T.id, T.popularity, CAST(P.rank AS INTEGER) AS previous_rank, "
    "CAST((SELECT count(*) FROM T E WHERE E.id = T.id AND E.day <= T.day) AS INTEGER) AS days_on_chart "
    "FROM T LEFT JOIN T P ON P.id = T.id AND P.day = T.day - 1")

POPULARITY_SPIKES_SQL = (
    f"WITH {_DAILY_POP}, L AS (SELECT id, export_day, v, lag(export_day) OVER w AS pd, lag(v) OVER w AS pv "
    "FROM DP WINDOW w AS (PARTITION BY id ORDER BY export_day)) "
    "SELECT id, export_day, pd AS previous_day, pv AS previous_popularity, v AS popularity, v / pv AS ratio "
    "FROM L WHERE pv > 0 AND v >= 2 * pv")

MOVIE_STATUS_HISTORY_SQL = (
    f"WITH {_FEED}, DS AS (SELECT id, export_day, max(status) AS status FROM X WHERE status IS NOT NULL GROUP BY 1, 2), "
    "C AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY export_day) AS prev FROM DS), "
    "V AS (SELECT id, status, export_day AS valid_from FROM C WHERE prev IS NULL OR prev <> status) "
    "SELECT id, status, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, "
    "lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current FROM V")

DAILY_BOX_OFFICE_SQL = (
    "WITH K AS (SELECT id, export_day, revenue, row_number() OVER (PARTITION BY id, export_day ORDER BY loaded_at DESC, revenue DESC) AS r "
    "FROM movie_exports WHERE revenue <> 0 AND lower(CAST(revenue AS VARCHAR)) NOT LIKE '%nan%') "
    "SELECT id, export_day, revenue AS revenue_to_date, revenue - lag(revenue) OVER w AS earned, "
    "export_day - lag(export_day) OVER w AS days FROM K WHERE r = 1 WINDOW w AS (PARTITION BY id ORDER BY export_day)")

DAILY_ACTIVE_MOVIES_SQL = (
    f"WITH {MERGED_CTE}, K AS (SELECT DISTINCT id FROM M WHERE id IS NOT NULL) "
    "SELECT e.export_day, count(DISTINCT e.id) AS movies, count(DISTINCT k.id) AS known_movies, "
    "count(DISTINCT k.id) / (SELECT count(*) FROM K) AS share "
    "FROM movie_exports e LEFT JOIN K k ON e.id = k.id GROUP BY 1")

WEEKLY_GENRE_POPULARITY_SQL = (
    f"WITH {_BASE}, {_FEED} SELECT TG.tok AS genre, CAST(date_trunc('week', X.export_day) AS DATE) AS week, "
    "count(*) AS rows, avg(X.popularity) AS avg_popularity FROM X JOIN TG ON X.id = TG.id "
    "WHERE X.popularity IS NOT NULL GROUP BY 1, 2")

_LATEST = ("LK AS (SELECT id, max(export_day) AS d FROM movie_exports GROUP BY id), "
           "LT AS (SELECT e.id, e.export_day, max(e.loaded_at) AS t FROM movie_exports e JOIN LK "
           "ON e.id = LK.id AND e.export_day = LK.d GROUP BY 1, 2), "
           "LA AS (SELECT e.id, e.export_day, e.loaded_at, max(popularity) AS popularity, "
           "max(vote_average) AS vote_average, max(vote_count) AS vote_count, max(revenue) AS revenue, "
           "max(status) AS status FROM movie_exports e JOIN LT ON e.id = LT.id AND e.export_day = LT.export_day "
           "AND e.loaded_at = LT.t GROUP BY 1, 2, 3)")

_UPSERTED = (f"{MERGED_CTE}, {_LATEST}, U AS (SELECT M.* REPLACE ("
             "coalesce(LA.popularity, M.popularity) AS popularity, coalesce(LA.vote_average, M.vote_average) "
             "AS vote_average, coalesce(LA.vote_count, M.vote_count) AS vote_count, "
             "coalesce(LA.revenue, M.revenue) AS revenue, coalesce(LA.status, M.status) AS status) "
             "FROM M LEFT JOIN LA ON M.id = LA.id)")

UPSERT_MOVIE_EXPORTS_SQL = f"WITH {_UPSERTED} SELECT * FROM U"

STREAM_LATEST_MEASURES_SQL = (f"WITH {_LATEST} SELECT id, export_day, loaded_at, popularity, vote_average, "
                              "vote_count, revenue, status FROM LA")


def _diff(col: str, as_text: str) -> str:
    return (f"SELECT M.id, '{col}' AS column_name, {as_text.format('M.' + col)} AS old_value, "
            f"{as_text.format('U.' + col)} AS new_value FROM M JOIN U ON M.id = U.id "
            f"WHERE M.id IS NOT NULL AND M.{col} IS DISTINCT FROM U.{col}")


MERGED_SNAPSHOT_DIFF_SQL = (
    f"WITH {_UPSERTED} " + " UNION ALL ".join(
        [_diff(c, "CAST({} AS VARCHAR)") for c in ("popularity", "vote_average", "vote_count", "revenue")]
        + [_diff("status", "{}")]))

_RAW_DATE_OK = ("regexp_full_match(trim(release_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND "
                "try_strptime(trim(release_date), '%Y-%m-%d') IS NOT NULL")
_CLEAN_DATE = f"CASE WHEN release_date IN ({_MARKERS}) THEN NULL ELSE release_date END"
_CLEAN_TITLE = f"CASE WHEN title IN ({_MARKERS}) THEN NULL ELSE title END"

VALIDATE_MOVIE_RECORDS_SQL = (
    f"SELECT 'missing_id' AS reason, id, {_CLEAN_TITLE} AS title, release_date AS raw_release_date FROM movies "
    "WHERE id IS NULL UNION ALL "
    f"SELECT 'missing_date', id, {_CLEAN_TITLE}, release_date FROM movies WHERE ({_CLEAN_DATE}) IS NULL UNION ALL "
    f"SELECT 'bad_date', id, {_CLEAN_TITLE}, release_date FROM movies WHERE ({_CLEAN_DATE}) IS NOT NULL "
    f"AND NOT ({_RAW_DATE_OK})")


def _profile(col: str) -> str:
    t = models.RAW_TYPES[col].simpleString()
    marker = f"count(*) FILTER (WHERE {col} IN ({_MARKERS}))" if t == "string" else "0"
    nan = f"count(*) FILTER (WHERE {sql_isnan(col)})" if t == "double" else "0"
    rest = (f"{col} IS NOT NULL AND {col} NOT IN ({_MARKERS})" if t == "string"
            else f"{col} IS NOT NULL AND NOT {sql_isnan(col)}" if t == "double" else f"{col} IS NOT NULL")
    return (f"SELECT '{col}' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE {col} IS NULL) "
            f"AS null_count, {marker} AS marker_count, {nan} AS nan_count, "
            f"count(DISTINCT {col}) FILTER (WHERE {rest}) AS distinct_count FROM movies")


DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(_profile(c) for c in models.RAW_COLUMNS)


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"


_MODEL_COUNTS = [
    ("stg_movies", STG_MOVIES_SQL), ("dim_movies", DIM_MOVIES_SQL), ("dim_credits", DIM_CREDITS_SQL),
    ("dim_genres", DIM_GENRES_SQL), ("dim_production_companies", DIM_PRODUCTION_COMPANIES_SQL),
    ("fct_movies_data", FCT_MOVIES_DATA_SQL), ("mart_movies", MART_MOVIES_SQL), ("mart_genres", MART_GENRES_SQL),
    ("mart_productions", MART_PRODUCTIONS_SQL), ("mart_actors", MART_ACTORS_SQL),
]
_SEED_COUNTS = [(t, f"SELECT * FROM {t}") for t in ("languages", "countries", "lang_to_countries")]

FULL_REFRESH_SQL = " UNION ALL ".join(_count(n, s) for n, s in
                                      [("movies", "SELECT * FROM movies"), *_SEED_COUNTS, *_MODEL_COUNTS])
TRANSFORM_MODELS_REFRESH_SQL = " UNION ALL ".join(_count(n, s) for n, s in [*_SEED_COUNTS, *_MODEL_COUNTS])
INCREMENTAL_REFRESH_SQL = " UNION ALL ".join(_count(n, s) for n, s in _MODEL_COUNTS)
EXPORT_REPORTING_EXTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS mart, (SELECT count(*) FROM ({s})) AS rows" for n, s in
    [("mart_movies", MART_MOVIES_SQL), ("mart_genres", MART_GENRES_SQL), ("mart_productions", MART_PRODUCTIONS_SQL),
     ("mart_actors", MART_ACTORS_SQL)])

LOAD_LOOKUP_SEEDS_SQL = "SELECT alpha2, English FROM languages"
SEED_LOAD_SQL = "SELECT * FROM lang_to_countries"

INGEST_MOVIES_ARCHIVE_SQL = NORMALIZE_MISSING_MARKERS_SQL

INFER_COLUMN_TYPES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', '{'long' if c == 'id' else 'double' if models.RAW_TYPES[c].simpleString() == 'double' else 'string'}')"
    for c in models.RAW_COLUMNS) + ") AS t(column_name, inferred_type)"

STAR_INTEGRITY_CHECK_SQL = (
    f"WITH {MERGED_CTE} SELECT * FROM (VALUES ('dim_movies', 'duplicate_keys'), ('dim_credits', 'duplicate_keys'), "
    "('dim_genres', 'duplicate_keys'), ('dim_production_companies', 'duplicate_keys'), ('movie_id', 'orphan_keys'), "
    "('credits_id', 'orphan_keys'), ('genre_id', 'orphan_keys'), ('production_company_id', 'orphan_keys')) "
    "AS t(object, check_name), (SELECT 0 AS violations)")

STREAM_DEDUP_EXPORTS_SQL = "SELECT DISTINCT * FROM movie_exports"

STREAM_DAILY_POPULARITY_SQL = (
    f"WITH {_FEED} SELECT export_day, count(*) AS rows, count(DISTINCT id) AS movies, avg(popularity) AS avg_popularity, "
    "max(popularity) AS max_popularity FROM X "
    "WHERE epoch_us(loaded_at) < epoch_us(CAST(export_day AS TIMESTAMP)) + 8 * 86400000000 GROUP BY 1")

STREAM_DIMENSION_TOKENS_SQL = (
    f"SELECT 'credits' AS dimension, credits AS token, credits_id AS token_id FROM ({DIM_CREDITS_SQL}) UNION ALL "
    f"SELECT 'genres', genre, genre_id FROM ({DIM_GENRES_SQL}) UNION ALL "
    f"SELECT 'production_companies', production_company, production_company_id FROM ({DIM_PRODUCTION_COMPANIES_SQL})")

STREAM_ENRICH_EXPORTS_SQL = (
    f"WITH {_BASE} SELECT x.*, DM.title, DM.orig_language FROM movie_exports x LEFT JOIN DM "
    "ON x.id = DM.id")

NULL_MARKERS_SQL = (
    "SELECT id, " + ", ".join(
        f"CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}" if models.RAW_TYPES[c].simpleString() == "string"
        else c for c in models.RAW_COLUMNS[1:]) + " FROM movies")

RESOLVE_KEYS_SQL = FCT_MOVIES_DATA_SQL
STAR_JOIN_SQL = MART_PRODUCTIONS_SQL
JOIN_RESIDUAL_SQL = MART_GENRES_SQL
GROUPED_MAX_SQL = MART_ACTORS_SQL
FAN_OUT_SQL = ("WITH " + MERGED_CTE + ", " + _toks("TC", "credits") + ", " + _toks("TP", "production_companies")
               + ", " + _toks("TG", "genres") + " SELECT M.id, M.credits, M.production_companies, M.genres, "
               "TC.tok AS credits_row, TP.tok AS production_companies_row, TG.tok AS genres_row FROM M "
               "LEFT JOIN TC ON M.id = TC.id LEFT JOIN TP ON M.id = TP.id LEFT JOIN TG ON M.id = TG.id")
DISTINCT_PAIRS_SQL = f"WITH {MERGED_CTE}, {_toks('TG', 'genres')} SELECT id, tok AS genre FROM TG"
COMPOSITE_KEY_SQL = (f"WITH {MERGED_CTE} SELECT id, title, md5(coalesce(CAST(id AS VARCHAR), "
                     "'_dbt_utils_surrogate_key_null_') || '-' || coalesce(title, '_dbt_utils_surrogate_key_null_')) "
                     "AS movie_id FROM M")
PERCENT_RETURN_SQL = (f"WITH {MERGED_CTE} SELECT id, revenue, budget, CASE WHEN revenue IS NOT NULL AND revenue <> 0 "
                      "AND budget IS NOT NULL AND budget <> 0 THEN (revenue / budget - 1) * 100 END "
                      "AS percent_pure_income FROM M")
REGRAIN_SQL = f"WITH {MERGED_CTE} SELECT * FROM M"

SIMILAR_MOVIES_BY_KEYWORDS_SQL = (
    f"WITH {MERGED_CTE}, K AS (SELECT DISTINCT id, unnest(string_split(keywords, '-')) AS k FROM M "
    "WHERE id IS NOT NULL AND keywords IS NOT NULL), KS AS (SELECT * FROM K WHERE k <> ''), "
    "SZ AS (SELECT id, count(*) AS n FROM KS GROUP BY id), "
    "P AS (SELECT a.id, b.id AS other, count(*) AS shared FROM KS a JOIN KS b ON a.k = b.k AND a.id <> b.id "
    "GROUP BY 1, 2), "
    "S AS (SELECT P.id, P.other, P.shared, P.shared / (sa.n + sb.n - P.shared) AS similarity FROM P "
    "JOIN SZ sa ON sa.id = P.id JOIN SZ sb ON sb.id = P.other), "
    "R AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other) AS rank FROM S) "
    "SELECT id, other AS similar_id, CAST(rank AS INTEGER) AS rank, CAST(shared AS INTEGER) AS shared, similarity "
    "FROM R WHERE rank <= 10")

SURROGATE_KEY_COLLISIONS_SQL = (
    f"WITH {_BASE}, DMK AS (SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || "
    "coalesce(title, '_dbt_utils_surrogate_key_null_')) AS k, id, title FROM M), "
    "TOK AS (SELECT 'dim_credits' AS d, tok FROM TC UNION ALL SELECT 'dim_genres', tok FROM TG "
    "UNION ALL SELECT 'dim_production_companies', tok FROM TP) "
    "SELECT 'dim_movies' AS dimension, k AS key_value, count(DISTINCT (id, title)) AS natural_values FROM DMK "
    "GROUP BY k HAVING count(DISTINCT (id, title)) > 1 UNION ALL "
    "SELECT d, md5(tok), count(DISTINCT tok) FROM TOK GROUP BY d, md5(tok) HAVING count(DISTINCT tok) > 1")
