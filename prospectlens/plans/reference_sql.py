"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

The landed tables are views under their own names. Tests run each statement in DuckDB and compare the
result with the Spark query as a multiset of rows. The name keys use explicit Unicode letter classes where
the Spark expressions use Unicode word boundaries, because DuckDB's ``\\b`` only knows ASCII letters.
"""

from __future__ import annotations

from prospectlens.schemas import FEATURE_CAPS, FEATURE_LABELS, FEATURES

_WS = r"[\s\x{0B}\x{85}\p{Z}]"
_NONWORD = r"[^\p{L}\p{Nl}\p{M}\p{Nd}_]"


def name_key_sql(expr: str) -> str:
    """The link key of a name: see ``prospectlens.functions.names.name_key``."""
    s = f"regexp_replace(lower({expr}), '\\p{{P}}', '', 'g')"
    s = f"regexp_replace({s}, '{_WS}+', ' ', 'g')"
    s = f"regexp_replace({s}, '(^|{_NONWORD})(jr|sr|i|ii|iii|iv|v)$', '\\1')"
    for word in ("junior", "senior"):
        for _ in range(2):
            s = f"regexp_replace({s}, '(^|{_NONWORD}){word}({_NONWORD}|$)', '\\1\\2', 'g')"
    s = f"regexp_replace({s}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"regexp_replace({s}, '{_WS}+', ' ', 'g')"


def name_key_loose_sql(expr: str) -> str:
    """The earlier, looser key: see ``prospectlens.functions.names.name_key_loose``."""
    s = f"regexp_replace(lower({expr}), '\\p{{P}}', '', 'g')"
    for _ in range(2):
        s = f"regexp_replace({s}, '(^|{_NONWORD})(jr|sr|ii|iii|iv)({_NONWORD}|$)', '\\1\\3', 'g')"
    s = f"regexp_replace({s}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"regexp_replace({s}, '{_WS}+', ' ', 'g')"


def whole_number_sql(expr: str) -> str:
    d = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"(CASE WHEN isfinite({d}) THEN TRY_CAST(trunc({d}) AS INTEGER) END)"


ROLLUP_COLUMNS_SQL = """season, athlete_id, athlete_display_name, team_display_name, minutes, points, rebounds,
    assists, steals, blocks, field_goals_made, field_goals_attempted, three_point_field_goals_made,
    three_point_field_goals_attempted, free_throws_made, free_throws_attempted"""

LOAD_BOX_SCORES_SQL = f"SELECT {ROLLUP_COLUMNS_SQL} FROM box_scores WHERE season BETWEEN 2021 AND 2025"

PLAYED_GAMES_SQL = LOAD_BOX_SCORES_SQL + " AND points IS NOT NULL AND minutes > 0"

LOAD_DRAFT_HISTORY_SQL = (
    f"SELECT * FROM draft_history WHERE {whole_number_sql('SEASON')} BETWEEN 2021 AND 2025"
)

_PICKS = f"""SELECT {whole_number_sql('SEASON')} AS draft_season, {whole_number_sql('OVERALL_PICK')} AS overall_pick,
    {whole_number_sql('ROUND_NUMBER')} AS draft_round, TEAM_NAME AS draft_team, ORGANIZATION AS college,
    {{key}} AS draft_clean_name{{extra}}
  FROM ({LOAD_DRAFT_HISTORY_SQL}) d WHERE ORGANIZATION_TYPE = 'College/University'"""

TYPED_COLLEGE_PICKS_SQL = _PICKS.format(key=name_key_sql("PLAYER_NAME"), extra="")


def _ratio(made: str, att: str, zero: str) -> str:
    m, a = f"coalesce(sum({made}), 0)::DOUBLE", f"coalesce(sum({att}), 0)::DOUBLE"
    return f"CASE WHEN {a} <> 0 THEN {m} / {a} WHEN {m} = 0 THEN {zero} ELSE 'inf'::DOUBLE END"


def _means(strict: bool) -> str:
    out = []
    for name, src in (("mpg", "minutes"), ("ppg", "points"), ("rpg", "rebounds"), ("apg", "assists"), ("spg", "steals"), ("bpg", "blocks")):
        if strict:
            out.append(f"CASE WHEN count({src}) = count(*) THEN avg({src}) END AS {name}")
        else:
            out.append(f"avg({src}) AS {name}")
    return ", ".join(out)


def _season_stats(strict: bool, key) -> str:
    zero = "NULL::DOUBLE" if strict else "0.0"
    return f"""SELECT season, athlete_id, athlete_display_name, team_display_name, count(*) AS games, {_means(strict)},
    {_ratio('field_goals_made', 'field_goals_attempted', zero)} AS fg_pct,
    {_ratio('three_point_field_goals_made', 'three_point_field_goals_attempted', zero)} AS three_pct,
    {_ratio('free_throws_made', 'free_throws_attempted', zero)} AS ft_pct,
    {key('athlete_display_name')} AS clean_name
  FROM ({PLAYED_GAMES_SQL}) g GROUP BY season, athlete_id, athlete_display_name, team_display_name"""


SEASON_STATS_SQL = _season_stats(False, name_key_sql)

_LINK = """SELECT s.season, s.athlete_id, s.athlete_display_name, s.team_display_name, s.games, s.mpg, s.ppg, s.rpg,
    s.apg, s.spg, s.bpg, s.fg_pct, s.three_pct, s.ft_pct, s.clean_name, p.draft_season, p.overall_pick,
    p.draft_round, p.draft_team, p.college, CASE WHEN p.overall_pick IS NOT NULL THEN 1 ELSE 0 END AS drafted
  FROM ({stats}) s LEFT JOIN ({picks}) p ON s.clean_name IS NOT DISTINCT FROM p.draft_clean_name"""

LINK_BY_NAME_SQL = _LINK.format(stats=SEASON_STATS_SQL, picks=TYPED_COLLEGE_PICKS_SQL)

MATCH_AUDIT_SQL = f"""SELECT
  (SELECT count(overall_pick) FROM ({LINK_BY_NAME_SQL}) l) AS matched_count,
  (SELECT count(*) FROM ({TYPED_COLLEGE_PICKS_SQL}) p) AS total_draft,
  (SELECT count(*) FROM ({TYPED_COLLEGE_PICKS_SQL}) p
     WHERE EXISTS (SELECT 1 FROM ({SEASON_STATS_SQL}) s WHERE s.clean_name IS NOT DISTINCT FROM p.draft_clean_name))
    AS matched_picks"""

AMBIGUOUS_NAME_KEYS_SQL = f"""WITH s AS ({SEASON_STATS_SQL}), p AS ({TYPED_COLLEGE_PICKS_SQL}), l AS ({LINK_BY_NAME_SQL}),
  a AS (SELECT clean_name AS key, count(DISTINCT athlete_id) AS n_athletes FROM s WHERE clean_name IS NOT NULL GROUP BY 1),
  k AS (SELECT draft_clean_name AS key, count(*) AS n_picks FROM p WHERE draft_clean_name IS NOT NULL GROUP BY 1),
  r AS (SELECT clean_name AS key, count(*) AS n_rows FROM l WHERE overall_pick IS NOT NULL AND clean_name IS NOT NULL GROUP BY 1)
SELECT a.key, a.n_athletes, k.n_picks, coalesce(r.n_rows, 0) AS n_rows
  FROM a JOIN k ON a.key = k.key LEFT JOIN r ON r.key = a.key
  WHERE a.n_athletes > 1 OR k.n_picks > 1"""

UNMATCHED_COLLEGE_PICKS_SQL = f"""WITH s AS ({SEASON_STATS_SQL}),
  p AS ({_PICKS.format(key=name_key_sql('PLAYER_NAME'), extra=', PLAYER_NAME')})
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.clean_name IS NOT DISTINCT FROM p.draft_clean_name)"""

_LATEST = """WITH l AS ({linked}), m AS (SELECT athlete_id, max(season) AS latest FROM l GROUP BY athlete_id)
SELECT l.* FROM l JOIN m ON l.athlete_id IS NOT DISTINCT FROM m.athlete_id AND l.season = m.latest"""

LATEST_SEASON_PLAYERS_SQL = _LATEST.format(linked=LINK_BY_NAME_SQL)

_CANONICAL = "season, athlete_id, athlete_display_name, team_display_name, draft_season, overall_pick, draft_round, draft_team, college"

_DEDUPE_PICKS = """SELECT draft_season, overall_pick, draft_round, draft_team, college, draft_clean_name FROM (
  SELECT *, row_number() OVER (PARTITION BY draft_clean_name, draft_season
    ORDER BY overall_pick ASC NULLS LAST, draft_round ASC NULLS LAST, draft_team ASC NULLS LAST, college ASC NULLS LAST) AS rn
  FROM ({picks}) p) WHERE rn = 1"""

DEDUPE_PICKS_SQL = _DEDUPE_PICKS.format(picks=TYPED_COLLEGE_PICKS_SQL)

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _CANONICAL.split(", "))

_DEDUPE_SEASONS = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, season ORDER BY {order}) AS rn FROM ({linked}) l) WHERE rn = 1"""

DEDUPE_PLAYER_SEASONS_SQL = _DEDUPE_SEASONS.format(order=_ORDER, linked=LINK_BY_NAME_SQL)

QUARANTINE_UNPLAYED_ROWS_SQL = """SELECT *, CASE WHEN points IS NULL THEN 'null_points'
    WHEN minutes IS NULL THEN 'null_minutes' ELSE 'no_minutes' END AS reason
  FROM box_scores WHERE season BETWEEN 2021 AND 2025 AND (points IS NULL OR minutes IS NULL OR minutes <= 0)"""

_EARLIER_PICKS = _DEDUPE_PICKS.format(picks=_PICKS.format(key=name_key_loose_sql("PLAYER_NAME"), extra=""))
_EARLIER_LINK = _LINK.format(stats=_season_stats(True, name_key_loose_sql), picks=_EARLIER_PICKS)
BUILD_PLAYERS_EARLIER_RULES_SQL = (
    "SELECT athlete_id, athlete_display_name, team_display_name, season, games, mpg, ppg, rpg, apg, spg, bpg, "
    "fg_pct, three_pct, ft_pct, drafted, overall_pick, draft_season, draft_team, college FROM ("
    + _LATEST.format(linked=_DEDUPE_SEASONS.format(order=_ORDER, linked=_EARLIER_LINK))
    + ")"
)

UPSERT_BOX_SCORE_CORRECTIONS_SQL = """WITH reg AS (SELECT * FROM box_scores WHERE athlete_id IS NOT NULL AND athlete_id <> 0),
  lat AS (SELECT game_id, athlete_id, max(ingested_at) AS m FROM reg GROUP BY game_id, athlete_id)
SELECT DISTINCT reg.* FROM reg JOIN lat ON reg.game_id IS NOT DISTINCT FROM lat.game_id
    AND reg.athlete_id = lat.athlete_id AND reg.ingested_at = lat.m
UNION ALL
SELECT DISTINCT * FROM box_scores WHERE athlete_id IS NULL OR athlete_id = 0"""

SCENARIO_ROWS_SQL = f"""SELECT scenario_id, 'Custom Player' AS athlete_display_name, 'N/A' AS team_display_name,
    {', '.join(FEATURES)}, NULL::INTEGER AS season, NULL::BIGINT AS games, NULL::DOUBLE AS fg_pct,
    NULL::DOUBLE AS three_pct, NULL::DOUBLE AS ft_pct, NULL::INTEGER AS drafted, NULL::INTEGER AS overall_pick,
    NULL::INTEGER AS draft_round, NULL::VARCHAR AS draft_team
  FROM scenarios"""

SCENARIO_RADAR_SQL = " UNION ALL ".join(
    f"SELECT scenario_id, '{f}' AS stat, CASE WHEN {f} IS NULL THEN NULL ELSE least({f} / {FEATURE_CAPS[f]} * 100.0, 100.0) END AS scaled FROM scenarios"
    for f in FEATURES
)


def decimal_text_sql(expr: str) -> str:
    """Shortest decimal text of an already rounded double; 'Inf' for infinity."""
    t = f"regexp_replace(CAST({expr} AS VARCHAR), '\\.0$', '')"
    return f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = 'inf'::DOUBLE THEN 'Inf' WHEN {expr} = 0 THEN '0' ELSE {t} END)"


SCENARIO_STAT_SHEET_SQL = " UNION ALL ".join(
    [
        f"SELECT scenario_id, '{FEATURE_LABELS[f]}' AS metric, {decimal_text_sql(f'(round_even({f} * 100.0, 0) / 100.0)')} AS value FROM scenarios"
        for f in FEATURES
    ]
    + [
        f"SELECT scenario_id, '{m}' AS metric, 'N/A' AS value FROM scenarios"
        for m in ("Field Goal %", "3-Point %", "Free Throw %", "Games Played")
    ]
)

INGEST_BOX_SCORES_STREAM_SQL = "SELECT * FROM box_scores"

_ALL_NAMES = """SELECT DISTINCT name FROM (SELECT athlete_display_name AS name FROM box_scores
  UNION ALL SELECT PLAYER_NAME AS name FROM draft_history) n WHERE name IS NOT NULL"""

NAME_KEYS_SQL = f"SELECT name, {name_key_sql('name')} AS key FROM ({_ALL_NAMES}) n"

NAME_KEYS_LOOSE_SQL = f"SELECT name, {name_key_loose_sql('name')} AS key FROM ({_ALL_NAMES}) n"


# Serving queries that do not depend on the fitted model. ``_P`` is the unscored player table.
_P = f"({LATEST_SEASON_PLAYERS_SQL})"
_D = "::DOUBLE"

DISTINCT_NAMES_SQL = f"SELECT DISTINCT athlete_display_name FROM {_P} p WHERE athlete_display_name IS NOT NULL"

SORTED_NAMES_SQL = f"""SELECT row_number() OVER (ORDER BY athlete_display_name) AS position, athlete_display_name
  FROM ({DISTINCT_NAMES_SQL}) n"""

FEATURE_MAX_SQL = " UNION ALL ".join(f"SELECT '{f}' AS feature, max({f}){_D} AS max_value FROM {_P} p" for f in FEATURES)

VALUE_GRID_SQL = f"""SELECT m.feature, CAST(s.step AS INTEGER) AS step,
    CASE WHEN s.step = 49 THEN 1.2 * m.max_value ELSE s.step * ((1.2 * m.max_value) / 49) END AS value
  FROM ({FEATURE_MAX_SQL}) m CROSS JOIN (SELECT range AS step FROM range(50)) s"""

_IDENTITY = "season, athlete_id, athlete_display_name, team_display_name, draft_season, overall_pick"


def _capped(expr: str, cap: float) -> str:
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE least({expr} / {cap} * 100.0, 100.0) END"


RADAR_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {_IDENTITY}, '{f}' AS stat, {_capped(f, FEATURE_CAPS[f])} AS scaled FROM {_P} p" for f in FEATURES
)


def _round_sql(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(CASE WHEN isinf({expr}) THEN {expr} ELSE round_even({expr} * {scale}.0, 0) / {scale}.0 END)"


_SHEET_RATIOS = (("Field Goal %", "fg_pct"), ("3-Point %", "three_pct"), ("Free Throw %", "ft_pct"))

STAT_SHEET_SQL = " UNION ALL ".join(
    [f"SELECT {_IDENTITY}, '{FEATURE_LABELS[f]}' AS metric, {decimal_text_sql(_round_sql(f, 2))} AS value FROM {_P} p" for f in FEATURES]
    + [
        f"SELECT {_IDENTITY}, '{label}' AS metric, coalesce({decimal_text_sql(_round_sql(c + ' * 100.0', 1))} || '%', 'N/A') AS value FROM {_P} p"
        for label, c in _SHEET_RATIOS
    ]
    + [f"SELECT {_IDENTITY}, 'Games Played' AS metric, coalesce(CAST(games AS VARCHAR), 'N/A') AS value FROM {_P} p"]
)


def _band_sql(p: str) -> str:
    return (
        f"CASE WHEN {p} IS NULL THEN NULL WHEN {p} >= 90 THEN 'top' WHEN {p} >= 70 THEN 'high' "
        f"WHEN {p} >= 50 THEN 'mid' ELSE 'low' END"
    )


def _stat_percentile(f: str) -> str:
    return f"""SELECT {_IDENTITY}, '{f}' AS stat, {f}{_D} AS value,
    CASE WHEN {f} IS NULL THEN NULL ELSE
      (100.0{_D} * (SELECT count(*) FROM {_P} q WHERE q.{f} <= p.{f})) / (SELECT count({f}) FROM {_P} q) END AS percentile
  FROM {_P} p"""


STAT_PERCENTILES_SQL = "SELECT *, " + _band_sql("percentile") + " AS band FROM (" + " UNION ALL ".join(
    _stat_percentile(f) for f in FEATURES
) + ") t"


def _nice_width_sql(spread: str, bins: int) -> str:
    r = f"({spread} / {bins}.0)"
    k = f"floor(log10({r}))"
    cands = [f"(CASE WHEN {m} * pow(10.0, {k} + {s}) >= {r} THEN {m} * pow(10.0, {k} + {s}) END)" for s in (-1, 0, 1) for m in ("1.0", "2.0", "5.0")]
    return f"(CASE WHEN {spread} > 0 THEN least({', '.join(cands)}) ELSE 1.0 END)"


CLASS_HISTOGRAM_SQL = f"""WITH v AS (SELECT CASE WHEN drafted = 1 THEN 'Drafted' ELSE 'Not Drafted' END AS class, ppg{_D} AS x
    FROM {_P} p WHERE ppg IS NOT NULL AND drafted IN (0, 1)),
  w AS (SELECT {_nice_width_sql('(max(x) - min(x))', 30)} AS width FROM v),
  b AS (SELECT class, floor(x / width) AS bin, width FROM v CROSS JOIN w)
SELECT class, bin * width AS bin_start, bin * width + width AS bin_end, count(*) AS count FROM b GROUP BY class, bin, width"""

_DEFAULT_DRAFTED = f"""SELECT * FROM {_P} p WHERE drafted = 1 AND overall_pick BETWEEN 1 AND 60
    AND ppg BETWEEN 0 AND 35 AND games >= 1"""

DRAFTED_BOARD_SQL = f"""SELECT row_number() OVER (ORDER BY overall_pick NULLS LAST, {_ORDER}) AS position,
    athlete_display_name AS "Player", team_display_name AS "College", season AS "Season", overall_pick AS "Pick #",
    draft_round AS "Round", draft_team AS "NBA Team",
    {', '.join(f'{_round_sql(f, 1)} AS "{f.upper()}"' for f in FEATURES)}, games AS "Games"
  FROM ({_DEFAULT_DRAFTED}) d"""

_FIRST_PER_NAME = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_display_name ORDER BY {_ORDER}) AS rn
    FROM {_P} p WHERE athlete_display_name IS NOT NULL) f WHERE rn = 1"""

_SIDES = f"""WITH f AS ({_FIRST_PER_NAME}),
  l AS (SELECT pr.pair_id, pr.player2, {', '.join(f'f.{x} AS l_{x}' for x in FEATURES)} FROM player_pairs pr
          JOIN f ON pr.scenario_id IS NULL AND f.athlete_display_name = pr.player1
        UNION ALL
        SELECT pr.pair_id, pr.player2, {', '.join(f's.{x} AS l_{x}' for x in FEATURES)} FROM player_pairs pr
          JOIN scenarios s ON pr.scenario_id IS NOT NULL AND s.scenario_id = pr.scenario_id),
  pairs AS (SELECT l.*, {', '.join(f'f.{x} AS r_{x}' for x in FEATURES)} FROM l JOIN f ON f.athlete_display_name = l.player2)"""

COMPARE_STATS_SQL = _SIDES + " " + " UNION ALL ".join(
    f"SELECT pair_id, '{x.upper()}' AS stat, l_{x}{_D} AS player1, r_{x}{_D} AS player2 FROM pairs" for x in FEATURES
)

COMPARE_RADAR_SQL = _SIDES + " " + " UNION ALL ".join(
    f"SELECT pair_id, '{x.upper()}' AS stat, {_capped(f'l_{x}', FEATURE_CAPS[x])} AS player1, "
    f"{_capped(f'r_{x}', FEATURE_CAPS[x])} AS player2 FROM pairs"
    for x in FEATURES
)

SEARCH_NAMES_SQL = f"""SELECT query_id, CAST(position AS INTEGER) AS position, athlete_display_name FROM (
  SELECT q.query_id, n.athlete_display_name,
    row_number() OVER (PARTITION BY q.query_id ORDER BY n.athlete_display_name) AS position
  FROM name_queries q JOIN ({DISTINCT_NAMES_SQL}) n
    ON contains(lower(n.athlete_display_name), lower(q.query_text))
  WHERE q.kind = 'search' AND q.query_text IS NOT NULL) s
WHERE position <= 100"""


def _box_stats_feature(f: str) -> str:
    return f"""SELECT '{f}' AS feature, CASE WHEN drafted = 1 THEN 'Drafted' ELSE 'Undrafted' END AS draft_status,
      {f}{_D} AS v FROM {_P} p WHERE games >= 10 AND {f} IS NOT NULL"""


CLASS_BOX_STATS_SQL = f"""WITH v AS ({' UNION ALL '.join(_box_stats_feature(f) for f in FEATURES)}),
  r AS (SELECT *, row_number() OVER (PARTITION BY feature, draft_status ORDER BY v) AS rk,
          count(*) OVER (PARTITION BY feature, draft_status) AS n FROM v),
  pos AS (SELECT DISTINCT feature, draft_status, n, q, least(greatest(p * n + 0.5, 1.0), n{_D}) AS h
          FROM r CROSS JOIN (VALUES ('q1', 0.25), ('median', 0.5), ('q3', 0.75)) t(q, p)),
  qv AS (SELECT pos.feature, pos.draft_status, pos.n, pos.q,
           lo.v + (pos.h - floor(pos.h)) * (hi.v - lo.v) AS value
         FROM pos
         JOIN r lo ON lo.feature = pos.feature AND lo.draft_status = pos.draft_status AND lo.rk = floor(pos.h)
         JOIN r hi ON hi.feature = pos.feature AND hi.draft_status = pos.draft_status
           AND hi.rk = least(floor(pos.h) + 1, pos.n)),
  s AS (SELECT feature, draft_status, n, max(CASE WHEN q = 'q1' THEN value END) AS q1,
          max(CASE WHEN q = 'median' THEN value END) AS median, max(CASE WHEN q = 'q3' THEN value END) AS q3
        FROM qv GROUP BY feature, draft_status, n)
SELECT s.feature, s.draft_status, s.n, s.q1, s.median, s.q3,
    min(CASE WHEN v.v >= s.q1 - 1.5 * (s.q3 - s.q1) THEN v.v END) AS lower_whisker,
    max(CASE WHEN v.v <= s.q3 + 1.5 * (s.q3 - s.q1) THEN v.v END) AS upper_whisker,
    count(CASE WHEN v.v < s.q1 - 1.5 * (s.q3 - s.q1) OR v.v > s.q3 + 1.5 * (s.q3 - s.q1) THEN 1 END) AS n_outliers
  FROM s JOIN v ON v.feature = s.feature AND v.draft_status = s.draft_status
  GROUP BY s.feature, s.draft_status, s.n, s.q1, s.median, s.q3"""


# The draft model in SQL: the least-squares start, a fixed number of Newton steps (each an aggregation of
# X'WX and the score, then a Gauss-Jordan solve unrolled over a one-row table), and the inverse of the
# final information matrix for the standard errors. Newton converges quadratically, so the fixed count
# reaches the optimum to rounding.
NEWTON_STEPS = 12
_K = len(FEATURES) + 1
_X = ["1.0"] + list(FEATURES)


def _gauss_jordan(prefix: str, source: str, cols: int) -> tuple[list[str], str]:
    ctes, prev = [], source
    for k in range(_K):
        exprs = []
        for i in range(_K):
            for j in range(cols):
                if i == k:
                    e = f"a_{k}_{j} / a_{k}_{k}"
                else:
                    e = f"a_{i}_{j} - a_{i}_{k} * (a_{k}_{j} / a_{k}_{k})"
                exprs.append(f"{e} AS a_{i}_{j}")
        name = f"{prefix}_gj{k}"
        ctes.append(f"{name} AS MATERIALIZED (SELECT {', '.join(exprs)} FROM {prev})")
        prev = name
    return ctes, prev


def _h(i: int, j: int) -> str:
    return f"h_{min(i, j)}_{max(i, j)}"


def _eta(beta: str) -> str:
    e = f"{beta}.b0"
    for i, f in enumerate(FEATURES, start=1):
        e = f"({e} + {beta}.b{i} * t.{f})"
    return e


def _fit_ctes() -> list[str]:
    z = "(ln(3.0) + 4.0 / 3.0)"
    feats = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
    ctes = [
        f"players AS MATERIALIZED ({LATEST_SEASON_PLAYERS_SQL})",
        f"t AS MATERIALIZED (SELECT {', '.join(f'{f}{_D} AS {f}' for f in FEATURES)}, drafted{_D} AS y "
        f"FROM players WHERE drafted IS NOT NULL AND {feats})",
    ]
    xs = ["1.0"] + [f"t.{f}" for f in FEATURES]
    sums = [f"sum({xs[i]} * {xs[j]}) AS h_{i}_{j}" for i in range(_K) for j in range(i, _K)]
    sums += [f"sum({xs[i]} * CASE WHEN t.y = 1 THEN {z} ELSE -{z} END) AS g_{i}" for i in range(_K)]
    ctes.append(f"s0 AS MATERIALIZED (SELECT {', '.join(sums)} FROM t)")
    aug = [f"{_h(i, j)} AS a_{i}_{j}" for i in range(_K) for j in range(_K)] + [f"g_{i} AS a_{i}_{_K}" for i in range(_K)]
    ctes.append(f"aug0 AS MATERIALIZED (SELECT {', '.join(aug)} FROM s0)")
    gj, last = _gauss_jordan("start", "aug0", _K + 1)
    ctes += gj
    ctes.append(f"beta0 AS MATERIALIZED (SELECT {', '.join(f'a_{i}_{_K} AS b{i}' for i in range(_K))} FROM {last})")

    def information(m: int, beta: str) -> str:
        eta = _eta(beta)
        p = f"CASE WHEN e.eta >= 0 THEN 1.0 / (1.0 + exp(-abs(e.eta))) ELSE exp(-abs(e.eta)) / (1.0 + exp(-abs(e.eta))) END"
        ex = ["1.0"] + [f"e.{f}" for f in FEATURES]
        inner = f"SELECT t.*, {eta} AS eta FROM t CROSS JOIN {beta}"
        sums = [f"sum(q.w * {ex[i].replace('e.', 'q.')} * {ex[j].replace('e.', 'q.')}) AS h_{i}_{j}" for i in range(_K) for j in range(i, _K)]
        sums += [f"sum((q.y - q.p) * {ex[i].replace('e.', 'q.')}) AS g_{i}" for i in range(_K)]
        probs = f"SELECT e.*, {p} AS p, ({p}) * (1.0 - ({p})) AS w FROM ({inner}) e"
        return f"s{m} AS MATERIALIZED (SELECT {', '.join(sums)} FROM ({probs}) q)"

    for m in range(1, NEWTON_STEPS + 1):
        prev = f"beta{m - 1}"
        ctes.append(information(m, prev))
        ctes.append(f"aug{m} AS MATERIALIZED (SELECT {', '.join(aug)} FROM s{m})")
        gj, last = _gauss_jordan(f"step{m}", f"aug{m}", _K + 1)
        ctes += gj
        upd = ", ".join(f"{prev}.b{i} + {last}.a_{i}_{_K} AS b{i}" for i in range(_K))
        ctes.append(f"beta{m} AS MATERIALIZED (SELECT {upd} FROM {prev} CROSS JOIN {last})")
    final = f"beta{NEWTON_STEPS}"
    ctes.append(information(NEWTON_STEPS + 1, final))
    inv = [f"{_h(i, j)} AS a_{i}_{j}" for i in range(_K) for j in range(_K)]
    inv += [f"{1.0 if i == j else 0.0} AS a_{i}_{_K + j}" for i in range(_K) for j in range(_K)]
    ctes.append(f"auginv AS MATERIALIZED (SELECT {', '.join(inv)} FROM s{NEWTON_STEPS + 1})")
    gj, last = _gauss_jordan("inverse", "auginv", 2 * _K)
    ctes += gj
    ctes.append(f"model AS MATERIALIZED (SELECT {final}.*, {', '.join(f'sqrt({last}.a_{i}_{_K + i}) AS se{i}' for i in range(_K))} "
                f"FROM {final} CROSS JOIN {last})")
    return ctes


_FIT = _fit_ctes()


def _prob(alias: str) -> str:
    e = "model.b0"
    for i, f in enumerate(FEATURES, start=1):
        e = f"({e} + model.b{i} * {alias}.{f})"
    return f"1.0 / (1.0 + exp(-{e}))"


def _with_scored(body: str) -> str:
    scored = f"scored AS MATERIALIZED (SELECT p.*, {_prob('p')} AS pred_prob FROM players p CROSS JOIN model)"
    return "WITH " + ",\n".join(_FIT + [scored]) + "\n" + body


FIT_DRAFT_MODEL_SQL = _with_scored(
    " UNION ALL ".join(f"SELECT '{t}' AS term, b{i} AS coefficient, se{i} AS std_error FROM model" for i, t in enumerate(("intercept", *FEATURES)))
)

SCORE_PLAYERS_SQL = _with_scored("SELECT * FROM scored")

SCORE_SCENARIOS_SQL = _with_scored(f"SELECT s.scenario_id, {_prob('s')} AS pred_prob FROM scenarios s CROSS JOIN model")

_PCT = f"""SELECT {_IDENTITY}, drafted, draft_round, draft_team, pred_prob,
    CASE WHEN pred_prob IS NULL THEN NULL ELSE
      100.0{_D} * count(pred_prob) OVER (ORDER BY pred_prob NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      / count(pred_prob) OVER () END AS percentile
  FROM scored"""

PROBABILITY_PERCENTILES_SQL = _with_scored(f"SELECT {_IDENTITY}, pred_prob, percentile FROM ({_PCT}) x")


def _stars_sql(p: str) -> tuple[str, str]:
    tiers = [(99.5, 5.0, "Elite / Lottery Lock"), (99.3, 4.5, "Lottery Range"), (99.0, 4.0, "First Round"),
             (98.5, 3.5, "Late First / Early Second"), (97.5, 3.0, "Second Round"), (96.0, 2.5, "Fringe Draftable"),
             (93.0, 2.0, "On the Radar"), (85.0, 1.5, "Long Shot")]
    stars = "CAST(CASE WHEN " + p + " IS NULL THEN NULL " + " ".join(f"WHEN {p} >= {t} THEN {s}" for t, s, _ in tiers) + " ELSE 1.0 END AS DOUBLE)"
    label = "CASE WHEN " + p + " IS NULL THEN NULL " + " ".join(f"WHEN {p} >= {t} THEN '{lab}'" for t, _, lab in tiers) + " ELSE 'Unlikely' END"
    return stars, label


_STARS, _LABEL = _stars_sql("percentile")
_RATED = f"""SELECT *, {_STARS} AS stars, {_LABEL} AS label FROM ({_PCT}) x"""
_BAND = "CASE WHEN stars IS NULL THEN NULL WHEN stars >= 4 THEN 'high' WHEN stars >= 3 THEN 'mid' ELSE 'low' END"

STAR_RATINGS_SQL = _with_scored(f"SELECT {_IDENTITY}, percentile, stars, label, {_BAND} AS band FROM ({_RATED}) r")

PLAYER_CARDS_SQL = _with_scored(
    f"""SELECT {_IDENTITY}, {_round_sql('percentile', 1)} AS percentile_1dp, stars, label, {_BAND} AS band,
    CASE WHEN drafted = 1 THEN 'drafted' ELSE 'not drafted' END AS status,
    CASE WHEN drafted = 1 THEN draft_round END AS draft_round, CASE WHEN drafted = 1 THEN draft_team END AS draft_team
  FROM ({_RATED}) r"""
)

_DEFAULT_VIEW = "drafted = 1 AND overall_pick BETWEEN 1 AND 60 AND ppg BETWEEN 0 AND 35 AND games >= 1"

EXPLORER_FILTER_SQL = _with_scored(f"SELECT * FROM scored WHERE {_DEFAULT_VIEW}")

EXPLORER_KPIS_SQL = _with_scored(
    f"SELECT count(*) AS n_rows, {_round_sql('avg(ppg)', 1)} AS avg_ppg, {_round_sql('avg(pred_prob) * 100.0', 1)} AS avg_prob_pct "
    f"FROM scored WHERE {_DEFAULT_VIEW}"
)

BASE_RATE_SQL = _with_scored(f"SELECT count(*) AS n_players, {_round_sql(f'avg(drafted{_D}) * 100.0', 2)} AS drafted_pct FROM scored")

_TRAIN = "SELECT * FROM scored WHERE drafted IS NOT NULL AND " + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)

ACCURACY_SQL = _with_scored(
    f"SELECT avg(CASE WHEN (CASE WHEN pred_prob > 0.5 THEN 1 ELSE 0 END) = drafted THEN 1.0 ELSE 0.0 END) AS accuracy, "
    f"count(*) AS n_rows FROM ({_TRAIN}) tr"
)

ROC_AUC_SQL = _with_scored(
    f"""SELECT sum(pos * (neg_below + neg / 2.0)) / (max(n_pos){_D} * max(n_neg)) AS auc, max(n_pos) AS n_pos, max(n_neg) AS n_neg
  FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY pred_prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
          sum(pos) OVER () AS n_pos, sum(neg) OVER () AS n_neg
        FROM (SELECT pred_prob, sum(CASE WHEN drafted = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN drafted = 0 THEN 1 ELSE 0 END) AS neg
              FROM ({_TRAIN}) tr GROUP BY pred_prob) d) c"""
)

MIN_GAMES_COHORT_SQL = _with_scored(
    "SELECT *, CASE WHEN drafted = 1 THEN 'Drafted' ELSE 'Undrafted' END AS draft_status FROM scored WHERE games >= 10"
)

FIRST_PER_NAME_SQL = _with_scored(
    f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY athlete_display_name ORDER BY {_ORDER}) AS rn
    FROM scored WHERE athlete_display_name IS NOT NULL) f WHERE rn = 1"""
)

_ALL_VIEW = "ppg BETWEEN 0 AND 35 AND games >= 1"

PROSPECT_BOARD_SQL = _with_scored(
    f"""SELECT row_number() OVER (ORDER BY pred_prob DESC NULLS LAST, {_ORDER}) AS position,
    athlete_display_name AS "Player", team_display_name AS "College", season AS "Season",
    CASE WHEN drafted = 1 THEN 'Yes' ELSE 'No' END AS "Drafted",
    {', '.join(f'{_round_sql(f, 1)} AS "{f.upper()}"' for f in FEATURES)}, games AS "Games"
  FROM scored WHERE {_ALL_VIEW}"""
)

_FIRSTS = f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY athlete_display_name ORDER BY {_ORDER}) AS rn
    FROM scored WHERE athlete_display_name IS NOT NULL) f WHERE rn = 1"""

LOOKUP_PLAYERS_SQL = _with_scored(
    f"""SELECT q.query_id, f.athlete_display_name IS NOT NULL AS found, f.season, f.athlete_id, f.athlete_display_name,
    f.team_display_name, f.draft_season, f.overall_pick,
    CASE WHEN f.athlete_display_name IS NOT NULL THEN f.pred_prob ELSE 0.0 END AS pred_prob
  FROM name_queries q LEFT JOIN ({_FIRSTS}) f ON f.athlete_display_name = q.query_text WHERE q.kind = 'lookup'"""
)

REQUEST_KPIS_SQL = _with_scored(
    f"""SELECT r.request_id, count(s.ppg) AS n_rows, {_round_sql('avg(s.ppg)', 1)} AS avg_ppg,
    {_round_sql('avg(s.pred_prob) * 100.0', 1)} AS avg_prob_pct
  FROM board_requests r LEFT JOIN scored s ON s.ppg BETWEEN r.ppg_min AND r.ppg_max AND s.games >= r.min_games AND (
      (r.view = 'drafted' AND s.drafted = 1 AND s.overall_pick BETWEEN r.pick_min AND r.pick_max
        AND (r.draft_round IS NULL OR s.draft_round = r.draft_round)
        AND (r.draft_year IS NULL OR s.draft_season = r.draft_year))
      OR (r.view = 'all' AND (r.draft_year IS NULL OR s.season = r.draft_year)))
  GROUP BY r.request_id"""
)


def _probe_share(expr: str, column: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE 100.0{_D} * (SELECT count(*) FROM scored q WHERE q.{column} <= {expr}) "
        f"/ (SELECT count({column}) FROM scored q) END"
    )


_STARS_S, _LABEL_S = _stars_sql("percentile")

SCENARIO_CARDS_SQL = _with_scored(
    f"""SELECT scenario_id, pred_prob, percentile, {_round_sql('percentile', 1)} AS percentile_1dp, {_STARS_S} AS stars,
    {_LABEL_S} AS label, CASE WHEN percentile IS NULL THEN NULL WHEN {_STARS_S} >= 4 THEN 'high'
      WHEN {_STARS_S} >= 3 THEN 'mid' ELSE 'low' END AS band
  FROM (SELECT scenario_id, pred_prob, {_probe_share('x.pred_prob', 'pred_prob')} AS percentile
        FROM (SELECT s.scenario_id, {_prob('s')} AS pred_prob FROM scenarios s CROSS JOIN model) x) y"""
)

PROBE_PERCENTILES_SQL = _with_scored(
    " UNION ALL ".join(
        [
            f"SELECT scenario_id, 'pred_prob' AS stat, pred_prob AS value, {_probe_share('x.pred_prob', 'pred_prob')} AS percentile "
            f"FROM (SELECT s.scenario_id, {_prob('s')} AS pred_prob FROM scenarios s CROSS JOIN model) x"
        ]
        + [f"SELECT scenario_id, '{f}' AS stat, {f}{_D} AS value, {_probe_share(f's.{f}', f)} AS percentile FROM scenarios s" for f in FEATURES]
    )
)

_SIDE = ["name", "team", "season", *FEATURES, "prob"]


def _side_cols(alias: str, prefix: str, scenario: bool) -> str:
    if scenario:
        vals = ["'Custom Player'", "'N/A'", "NULL::INTEGER", *[f"{alias}.{f}{_D}" for f in FEATURES], _prob(alias)]
    else:
        vals = [f"{alias}.athlete_display_name", f"{alias}.team_display_name", f"{alias}.season",
                *[f"{alias}.{f}{_D}" for f in FEATURES], f"{alias}.pred_prob"]
    return ", ".join(f"{v} AS {prefix}_{c}" for v, c in zip(vals, _SIDE))


PAIR_PLAYERS_SQL = _with_scored(
    f"""SELECT l.pair_id, {', '.join(f'l.player1_{c}' for c in _SIDE)}, {_side_cols('r', 'player2', False)}
  FROM (SELECT pr.pair_id, pr.player2, {_side_cols('f', 'player1', False)} FROM player_pairs pr
          JOIN ({_FIRSTS}) f ON pr.scenario_id IS NULL AND f.athlete_display_name = pr.player1
        UNION ALL
        SELECT pr.pair_id, pr.player2, {_side_cols('s', 'player1', True)} FROM player_pairs pr
          JOIN scenarios s ON pr.scenario_id IS NOT NULL AND s.scenario_id = pr.scenario_id CROSS JOIN model) l
  JOIN ({_FIRSTS}) r ON r.athlete_display_name = l.player2"""
)


def _swept_prob(alias: str, feature: str) -> str:
    e = "model.b0"
    for i, f in enumerate(FEATURES, start=1):
        x = "g.value" if f == feature else f"{alias}.{f}"
        e = f"({e} + model.b{i} * {x})"
    return f"(1.0 / (1.0 + exp(-{e}))) * 100.0"


_GRID = f"""SELECT feature, step, CASE WHEN step = 49 THEN 1.2 * max_value ELSE step * ((1.2 * max_value) / 49) END AS value
  FROM (SELECT {' UNION ALL SELECT '.join(f"'{f}' AS feature, max({f}){_D} AS max_value FROM scored" for f in FEATURES)}) m
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS step FROM range(50)) s"""

SENSITIVITY_SWEEP_SQL = _with_scored(
    f"""SELECT {', '.join(f'p.{c}' for c in _IDENTITY.split(', '))}, g.step, g.value, {_swept_prob('p', 'ppg')} AS prob_pct,
    p.ppg{_D} AS current_value, p.pred_prob * 100.0 AS current_prob_pct
  FROM scored p CROSS JOIN ({_GRID}) g CROSS JOIN model WHERE g.feature = 'ppg'"""
)

SCENARIO_SENSITIVITY_SWEEP_SQL = _with_scored(
    " UNION ALL ".join(
        f"""SELECT s.scenario_id, g.feature, g.step, g.value, {_swept_prob('s', f)} AS prob_pct, s.{f}{_D} AS current_value,
    ({_prob('s')}) * 100.0 AS current_prob_pct
  FROM scenarios s CROSS JOIN ({_GRID}) g CROSS JOIN model WHERE g.feature = '{f}'"""
        for f in FEATURES
    )
)

def _side_rating(side: int) -> str:
    share = _probe_share(f"pp.player{side}_prob", "pred_prob")
    return f"{share} AS player{side}_percentile"


_PAIR_CTE = "pairs AS MATERIALIZED (" + PAIR_PLAYERS_SQL[PAIR_PLAYERS_SQL.rindex("SELECT l.pair_id"):] + ")"


def _with_pairs(body: str) -> str:
    scored = f"scored AS MATERIALIZED (SELECT p.*, {_prob('p')} AS pred_prob FROM players p CROSS JOIN model)"
    return "WITH " + ",\n".join(_FIT + [scored, _PAIR_CTE]) + "\n" + body


def _rated_side(side: int) -> str:
    p = f"player{side}_percentile"
    stars, label = _stars_sql(p)
    band = f"CASE WHEN {p} IS NULL THEN NULL WHEN {stars} >= 4 THEN 'high' WHEN {stars} >= 3 THEN 'mid' ELSE 'low' END"
    return f"player{side}_name, player{side}_team, {p}, {stars} AS player{side}_stars, {label} AS player{side}_label, {band} AS player{side}_band"


COMPARE_RATINGS_SQL = _with_pairs(
    f"""SELECT pair_id, {_rated_side(1)}, {_rated_side(2)}
  FROM (SELECT pp.*, {_side_rating(1)}, {_side_rating(2)} FROM pairs pp) r"""
)


def _diff_row(metric: str, a: str, b: str, d: str) -> str:
    return f"SELECT pair_id, '{metric}' AS metric, {a} AS player1, {b} AS player2, {d} AS difference FROM pairs"


COMPARE_DIFFERENCES_SQL = _with_pairs(
    " UNION ALL ".join(
        [
            _diff_row(
                "Draft Probability",
                f"{decimal_text_sql(_round_sql('player1_prob * 100.0', 1))} || '%'",
                f"{decimal_text_sql(_round_sql('player2_prob * 100.0', 1))} || '%'",
                f"{decimal_text_sql(_round_sql('(player1_prob - player2_prob) * 100.0', 1))} || ' pp'",
            )
        ]
        + [
            _diff_row(
                FEATURE_LABELS[f],
                decimal_text_sql(_round_sql(f"player1_{f}", 1)),
                decimal_text_sql(_round_sql(f"player2_{f}", 1)),
                decimal_text_sql(_round_sql(f"(player1_{f} - player2_{f})", 1)),
            )
            for f in FEATURES
        ]
        + [
            _diff_row("Season", "CAST(player1_season AS VARCHAR)", "CAST(player2_season AS VARCHAR)", "'-'"),
            _diff_row("Team", "player1_team", "player2_team", "'-'"),
        ]
    )
)

_EXPORT_FEATURES = ", ".join(f'{f} AS "{f.upper()}"' for f in FEATURES)

EXPORT_DRAFTED_CSV_SQL = _with_scored(
    f"""SELECT athlete_display_name AS "Player", team_display_name AS "College", season AS "Season", overall_pick AS "Pick",
    draft_round AS "Round", draft_team AS "NBA_Team", {_EXPORT_FEATURES}, games AS "Games", pred_prob AS "Pred_Prob"
  FROM scored WHERE {_DEFAULT_VIEW}"""
)

EXPORT_ALL_CSV_SQL = _with_scored(
    f"""SELECT athlete_display_name AS "Player", team_display_name AS "College", season AS "Season", drafted AS "Drafted",
    {_EXPORT_FEATURES}, games AS "Games", pred_prob AS "Pred_Prob"
  FROM scored WHERE {_ALL_VIEW}"""
)

PROBABILITY_HISTOGRAM_SQL = _with_scored(
    f"""SELECT bin * width AS bin_start, bin * width + width AS bin_end, count(*) AS count FROM (
    SELECT floor(pred_prob / width) AS bin, width FROM scored
      CROSS JOIN (SELECT {_nice_width_sql('(max(pred_prob) - min(pred_prob))', 50)} AS width FROM scored WHERE pred_prob IS NOT NULL) w
    WHERE pred_prob IS NOT NULL) b GROUP BY bin, width"""
)

ROC_CURVE_SQL = _with_scored(
    f"""SELECT pred_prob AS threshold,
    (n_pos - (pos_cum - pos)){_D} / n_pos AS tpr, (n_neg - (neg_cum - neg)){_D} / n_neg AS fpr, pos AS n_pos_at, neg AS n_neg_at
  FROM (SELECT pred_prob, pos, neg,
          sum(pos) OVER (ORDER BY pred_prob ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos_cum,
          sum(neg) OVER (ORDER BY pred_prob ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_cum,
          sum(pos) OVER () AS n_pos, sum(neg) OVER () AS n_neg
        FROM (SELECT pred_prob, sum(CASE WHEN drafted = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN drafted = 0 THEN 1 ELSE 0 END) AS neg
              FROM ({_TRAIN}) tr GROUP BY pred_prob) d) c"""
)

_STAT_ORDER = " ".join(f"WHEN '{f}' THEN {i}" for i, f in enumerate(FEATURES))

RANK_PLAYER_STRENGTHS_SQL = f"""WITH r AS (SELECT *, row_number() OVER () AS _row FROM {_P} p),
  s AS ({' UNION ALL '.join(
      f"SELECT {_IDENTITY}, _row, '{f}' AS stat, CASE WHEN {f} IS NULL THEN NULL ELSE (100.0{_D} * (SELECT count(*) FROM {_P} q WHERE q.{f} <= r.{f})) / (SELECT count({f}) FROM {_P} q) END AS percentile FROM r"
      for f in FEATURES)})
SELECT {_IDENTITY}, stat, percentile,
    CAST(row_number() OVER (PARTITION BY _row ORDER BY percentile DESC NULLS LAST, CASE stat {_STAT_ORDER} END) AS INTEGER) AS strength_rank
  FROM s"""
