"""Reference SQL for the movie models, in DuckDB's dialect.

These restate each model the long way round (explode, DISTINCT and join back,
as a warehouse model would) over the raw tables ``movies`` and ``languages``,
so tests can check the direct Spark plans of ``models`` against them.
"""

from starmart.functions import DATE_SHAPE, MISSING_MARKERS, NULL_TOKEN

_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)


def _txt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}"


def sql_isnan(c: str) -> str:
    """NaN test that also catches NaN bit patterns DuckDB's ``isnan`` misses (they print as 'nan')."""
    return f"(isnan({c}) OR lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def _num(c: str) -> str:
    return f"CASE WHEN {sql_isnan(c)} THEN NULL ELSE {c} END AS {c}"


# Raw records with markers and NaN as NULL, all twenty columns, repeats kept.
NORMALIZED_CTE = (
    "N AS (SELECT id, " + _txt("title") + ", " + _txt("genres") + ", " + _txt("original_language") + ", "
    + _txt("overview") + ", " + _num("popularity") + ", " + _txt("production_companies") + ", "
    + _txt("release_date") + ", " + _num("budget") + ", " + _num("revenue") + ", " + _num("runtime") + ", "
    + _txt("status") + ", " + _txt("tagline") + ", " + _num("vote_average") + ", " + _num("vote_count") + ", "
    + _txt("credits") + ", " + _txt("keywords") + ", " + _txt("poster_path") + ", " + _txt("backdrop_path")
    + ", " + _txt("recommendations") + " FROM movies)"
)

# Parsed date of a raw text value.
_PARSED = (f"CASE WHEN regexp_full_match(trim(release_date), '{DATE_SHAPE[1:-1]}') "
           "THEN try_strptime(trim(release_date), '%Y-%m-%d')::DATE END")

# The merged movies M.
MERGED_CTE = (
    NORMALIZED_CTE + ", D AS (SELECT * REPLACE (" + _PARSED + " AS release_date) FROM N), "
    "M AS (SELECT id, max(title) AS title, max(genres) AS genres, max(original_language) AS original_language, "
    "max(overview) AS overview, max(popularity) AS popularity, max(production_companies) AS production_companies, "
    "max(release_date) AS release_date, max(budget) AS budget, max(revenue) AS revenue, max(runtime) AS runtime, "
    "max(status) AS status, max(tagline) AS tagline, max(vote_average) AS vote_average, "
    "max(vote_count) AS vote_count, max(credits) AS credits, max(keywords) AS keywords, "
    "max(recommendations) AS recommendations FROM D WHERE release_date IS NOT NULL GROUP BY id)"
)

NORMALIZE_MISSING_MARKERS_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM N"

MERGE_MOVIE_RECORDS_SQL = f"WITH {MERGED_CTE} SELECT * FROM M"


def _key(*cols: str) -> str:
    parts = [f"coalesce(CAST({c} AS VARCHAR), '{NULL_TOKEN}')" for c in cols]
    return "md5(" + " || '-' || ".join(parts) + ")"


# Distinct (id, token) pairs of one list, joined back to every movie of M
# (a NULL list or a NULL id gives a NULL token): the warehouse form of staging.
def _tokens_cte(name: str, list_col: str) -> str:
    return (f"{name} AS (SELECT DISTINCT id, unnest(string_split({list_col}, '-')) AS tok "
            f"FROM M WHERE id IS NOT NULL AND {list_col} IS NOT NULL)")


_STAGING_CTES = (
    MERGED_CTE + ", " + _tokens_cte("TC", "credits") + ", " + _tokens_cte("TP", "production_companies")
    + ", " + _tokens_cte("TG", "genres")
    + ", S AS (SELECT M.*, TC.tok AS credits_row, TP.tok AS production_companies_row, TG.tok AS genres_row "
    "FROM M LEFT JOIN TC ON M.id = TC.id LEFT JOIN TP ON M.id = TP.id LEFT JOIN TG ON M.id = TG.id)"
)

STG_MOVIES_SQL = f"WITH {_STAGING_CTES} SELECT * FROM S"

_ENRICHED_CTE = ("E AS (SELECT M.*, l.English AS orig_language FROM M "
                 "LEFT JOIN languages l ON M.original_language = l.alpha2)")

DIM_MOVIES_SQL = (
    f"WITH {MERGED_CTE}, {_ENRICHED_CTE} SELECT {_key('id', 'title')} AS movie_id, id, title, orig_language, "
    "overview, popularity, release_date, budget, revenue, "
    "CASE WHEN revenue IS NOT NULL AND revenue <> 0 AND budget IS NOT NULL AND budget <> 0 "
    "THEN (revenue / budget - 1) * 100 END AS percent_pure_income, runtime, status, tagline, vote_average, "
    "vote_count, keywords, recommendations FROM E"
)


def _dim_sql(staging_col: str, token: str, key: str) -> str:
    return (f"WITH {_STAGING_CTES} SELECT {_key('t')} AS {key}, t AS {token} "
            f"FROM (SELECT DISTINCT {staging_col} AS t FROM S)")


DIM_CREDITS_SQL = _dim_sql("credits_row", "credits", "credits_id")
DIM_GENRES_SQL = _dim_sql("genres_row", "genre", "genre_id")
DIM_PRODUCTION_COMPANIES_SQL = _dim_sql("production_companies_row", "production_company",
                                        "production_company_id")

FCT_MOVIES_DATA_SQL = (
    f"WITH {_STAGING_CTES}, "
    f"DM AS (SELECT {_key('id', 'title')} AS movie_id, id FROM M), "
    f"DC AS (SELECT DISTINCT credits_row AS t, {_key('credits_row')} AS k FROM S), "
    f"DG AS (SELECT DISTINCT genres_row AS t, {_key('genres_row')} AS k FROM S), "
    f"DP AS (SELECT DISTINCT production_companies_row AS t, {_key('production_companies_row')} AS k FROM S) "
    "SELECT S.release_date, DM.movie_id, DC.k AS credits_id, DG.k AS genre_id, DP.k AS production_company_id "
    "FROM S LEFT JOIN DM ON S.id = DM.id LEFT JOIN DC ON S.credits_row = DC.t "
    "LEFT JOIN DG ON S.genres_row = DG.t LEFT JOIN DP ON S.production_companies_row = DP.t"
)

MART_MOVIES_SQL = (
    f"WITH {MERGED_CTE}, {_ENRICHED_CTE} SELECT id, title, orig_language, overview, popularity, release_date, "
    "budget, revenue, CASE WHEN revenue IS NOT NULL AND revenue <> 0 AND budget IS NOT NULL AND budget <> 0 "
    "THEN (revenue / budget - 1) * 100 END AS percent_pure_income, runtime, status, tagline, vote_average, "
    "vote_count, keywords, recommendations FROM E"
)

_LIST_MART_COLS = ("E.id, title, orig_language, overview, popularity, release_date, budget, revenue, runtime, "
                   "status, tagline, vote_average, vote_count, keywords, recommendations")

MART_GENRES_SQL = (f"WITH {_STAGING_CTES}, {_ENRICHED_CTE} SELECT {_LIST_MART_COLS}, TG.tok AS genre "
                   "FROM E JOIN TG ON E.id = TG.id")

MART_PRODUCTIONS_SQL = (f"WITH {_STAGING_CTES}, {_ENRICHED_CTE} SELECT {_LIST_MART_COLS}, "
                        "TP.tok AS production_company FROM E JOIN TP ON E.id = TP.id")

MART_ACTORS_SQL = (
    f"WITH {_STAGING_CTES}, {_ENRICHED_CTE} SELECT E.id, title, orig_language, max(popularity) AS popularity, "
    "max(release_date) AS release_date, max(budget) AS budget, max(revenue) AS revenue, max(runtime) AS runtime, "
    "max(vote_average) AS vote_average, max(vote_count) AS vote_count, TC.tok AS actor, max(TG.tok) AS genre "
    "FROM E JOIN TC ON E.id = TC.id JOIN TG ON E.id = TG.id GROUP BY E.id, title, orig_language, TC.tok"
)


def _bridge_sql(list_col: str, out: str) -> str:
    return (f"WITH {MERGED_CTE} SELECT id, tok AS {out}, min(pos) AS position FROM ("
            f"SELECT id, unnest(string_split({list_col}, '-')) AS tok, "
            f"generate_subscripts(string_split({list_col}, '-'), 1) AS pos "
            f"FROM M WHERE id IS NOT NULL AND {list_col} IS NOT NULL) GROUP BY id, tok")


MOVIE_GENRE_BRIDGE_SQL = _bridge_sql("genres", "genre")
MOVIE_CREDIT_BRIDGE_SQL = _bridge_sql("credits", "credit")
MOVIE_COMPANY_BRIDGE_SQL = _bridge_sql("production_companies", "production_company")
MOVIE_KEYWORD_BRIDGE_SQL = _bridge_sql("keywords", "keyword")

FCT_MOVIE_MONEY_SQL = (
    f"WITH {_STAGING_CTES}, "
    "P AS (SELECT DISTINCT id, title, release_date, budget, revenue, genres_row, production_companies_row FROM S), "
    "C AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM P) "
    f"SELECT release_date, CASE WHEN id IS NOT NULL THEN {_key('id', 'title')} END AS movie_id, "
    f"CASE WHEN genres_row IS NOT NULL THEN {_key('genres_row')} END AS genre_id, "
    f"CASE WHEN production_companies_row IS NOT NULL THEN {_key('production_companies_row')} END AS production_company_id, "
    "budget / n AS budget, revenue / n AS revenue FROM C"
)
