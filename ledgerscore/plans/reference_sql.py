"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state
exactly. Each constant reads the input tables as views named after them
(``lending_tx``, ``lending_tx_updates``, ``reserve_assets``, ``cluster_labels``)
and returns the same columns as the job of the same name. They are an
independent statement of the rules, used to test the Spark jobs.
"""

from __future__ import annotations

from ledgerscore import config

_AS_OF = "TIMESTAMPTZ '2023-07-01 00:00:00+00'"
_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_NUMERIC_TYPES = "('UBIGINT','BIGINT','DOUBLE','HUGEINT','UHUGEINT','INTEGER','UINTEGER')"


def _days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def _text_number(text: str) -> str:
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    x = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite({x}) THEN {x} END)"


def _value_number(kind: str, text: str) -> str:
    x = f"TRY_CAST({text} AS DOUBLE)"
    return (
        f"(CASE WHEN {kind} = 'VARCHAR' THEN {_text_number(text)} "
        f"WHEN {kind} IN {_NUMERIC_TYPES} AND isfinite({x}) THEN {x} END)"
    )


def _field_number(key: str) -> str:
    return (
        f"(CASE WHEN NOT is_obj OR {key}_t IS NULL THEN 0.0 WHEN {key}_t = 'NULL' THEN NULL "
        f"ELSE {_value_number(f'{key}_t', f'{key}_s')} END)"
    )


_PARSED = """parsed AS (
  SELECT *, CASE WHEN coalesce(json_valid(actionData), false) THEN json_type(actionData) = 'OBJECT' ELSE false END AS is_obj
  FROM lending_tx
), fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(actionData, '$.amount') END AS amount_t,
    CASE WHEN is_obj THEN json_extract_string(actionData, '$.amount') END AS amount_s,
    CASE WHEN is_obj THEN json_type(actionData, '$.assetPriceUSD') END AS price_t,
    CASE WHEN is_obj THEN json_extract_string(actionData, '$.assetPriceUSD') END AS price_s,
    CASE WHEN is_obj THEN json_type(actionData, '$.assetSymbol') END AS symbol_t,
    CASE WHEN is_obj THEN json_extract_string(actionData, '$.assetSymbol') END AS symbol_s,
    CASE WHEN is_obj THEN CAST(json_extract(actionData, '$.assetSymbol') AS VARCHAR) END AS symbol_j
  FROM parsed
)"""

_ASSET = (
    "(CASE WHEN NOT is_obj OR symbol_t IS NULL THEN '' WHEN symbol_t = 'NULL' THEN NULL "
    "WHEN symbol_t = 'VARCHAR' THEN symbol_s ELSE symbol_j END)"
)

_EXTRACTED = f"""{_PARSED}, extracted AS (
  SELECT doc_id, userWallet, txHash, to_timestamp("timestamp") AS ts, "timestamp", action, actionData, is_obj,
    amount_t, amount_s, price_t, price_s, symbol_t,
    {_field_number('amount')} AS amount,
    {_field_number('price')} AS price_usd,
    {_ASSET} AS asset
  FROM fields
)"""

_LEDGER = f"""{_EXTRACTED}, ledger AS (
  SELECT doc_id, userWallet, txHash, ts, action, amount, price_usd, asset, amount * price_usd AS amount_usd
  FROM extracted WHERE userWallet IS NOT NULL
)"""

LEDGER_ROWS_SQL = f"WITH {_LEDGER} SELECT * FROM ledger"

EPOCH_TO_TIMESTAMP_SQL = 'SELECT doc_id, "timestamp", to_timestamp("timestamp") AS ts FROM lending_tx'

PAYLOAD_FIELDS_SQL = f"WITH {_EXTRACTED} SELECT doc_id, amount, price_usd, asset FROM extracted"

_RAW_NUMBER_TEXT = r"""regexp_extract(actionData, '"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)"""

NUMERIC_AMOUNTS_SQL = f"""WITH {_EXTRACTED}
SELECT doc_id,
  CASE WHEN amount_t = 'VARCHAR' THEN amount_s ELSE {_RAW_NUMBER_TEXT} END AS raw,
  {_value_number('amount_t', 'amount_s')} AS value
FROM extracted WHERE is_obj AND amount_t IS NOT NULL AND amount_t <> 'NULL'"""

USD_VALUES_SQL = f"WITH {_LEDGER} SELECT doc_id, amount, price_usd, amount_usd FROM ledger"

BORROW_ROWS_SQL = f"WITH {_LEDGER} SELECT * FROM ledger WHERE action = 'borrow'"

_ACTION_LIST = ", ".join(f"'{a}'" for a in config.ACTIONS)

def _state(source: str = "ledger", keys: str = "userWallet") -> str:
    """Per-group aggregate state of ledger rows, as the body of a CTE."""
    per_action = ", ".join(
        f"sum(amount_usd) FILTER (WHERE action = '{a}') AS {a}_sum, "
        f"count(*) FILTER (WHERE action = '{a}') AS {a}_n, "
        f"avg(amount_usd) FILTER (WHERE action = '{a}') AS {a}_avg, "
        f"min(ts) FILTER (WHERE action = '{a}') AS {a}_first, "
        f"max(ts) FILTER (WHERE action = '{a}') AS {a}_last"
        for a in config.ACTIONS
    )
    return f"""SELECT {keys},
    count(txHash) AS total_transactions, min(ts) AS first_tx_time, max(ts) AS last_tx_time,
    count(DISTINCT asset) AS num_unique_assets, {per_action}
  FROM {source} GROUP BY {keys}"""


_WALLET_STATE = f"{_LEDGER}, state AS ({_state()})"


def _ratio(num: str, den: str) -> str:
    q = f"(CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE))"
    return f"(CASE WHEN {den} = 0 OR NOT isfinite({q}) THEN 0.0 ELSE {q} END)"


def _feature_columns(as_of: str = _AS_OF, keys: str = "userWallet") -> str:
    return ",\n    ".join(
        [
            keys,
            "CAST(total_transactions AS BIGINT) AS total_transactions",
            "first_tx_time",
            "last_tx_time",
            "CAST(num_unique_assets AS BIGINT) AS num_unique_assets",
            f"coalesce({_days('first_tx_time', 'last_tx_time')}, 0) AS wallet_age_days",
        ]
        + [
            c
            for a in config.ACTIONS
            for c in (
                f"coalesce({a}_sum, 0.0) AS {a}_total_amount_usd",
                f"CAST({a}_n AS BIGINT) AS {a}_num_actions",
                f"coalesce({a}_avg, 0.0) AS {a}_avg_amount_usd",
                f"{a}_first AS {a}_first_action_time",
                f"{a}_last AS {a}_last_action_time",
                f"coalesce(CAST({_days(f'{a}_first', f'{a}_last')} AS DOUBLE) / {a}_n, 0.0) AS {a}_frequency_days",
                f"coalesce({_days(f'{a}_last', as_of)}, 0) AS {a}_last_action_age_days",
            )
        ]
        + [
            f"{_ratio('coalesce(repay_sum, 0.0)', 'coalesce(borrow_sum, 0.0)')} AS repay_to_borrow_ratio_usd",
            f"{_ratio('liquidationcall_n', 'borrow_n')} AS liquidation_ratio",
        ]
    )


_FEATURE_COLUMNS = _feature_columns()

_FEATURES = f"""{_WALLET_STATE}, features AS (
  SELECT {_FEATURE_COLUMNS}
  FROM state
)"""

WALLET_FEATURES_SQL = f"WITH {_FEATURES} SELECT * FROM features"

WALLET_ACTIVITY_SQL = (
    f"WITH {_LEDGER} SELECT userWallet, count(txHash) AS total_transactions, "
    "min(ts) AS first_tx_time, max(ts) AS last_tx_time FROM ledger GROUP BY userWallet"
)

WALLET_DISTINCT_ASSETS_SQL = (
    f"WITH {_LEDGER} SELECT userWallet, count(DISTINCT asset) AS num_unique_assets FROM ledger GROUP BY userWallet"
)

WALLET_AGE_SQL = (
    f"WITH {_LEDGER} SELECT userWallet, {_days('min(ts)', 'max(ts)')} AS wallet_age_days FROM ledger GROUP BY userWallet"
)

WALLET_LAST_TX_AGE_SQL = (
    f"WITH {_LEDGER} SELECT userWallet, {_days('max(ts)', _AS_OF)} AS last_tx_age_days FROM ledger GROUP BY userWallet"
)

_STATS = f"""{_LEDGER}, stats AS (
  SELECT userWallet, action, coalesce(sum(amount_usd), 0.0) AS total_amount_usd, count(*) AS num_actions,
    avg(amount_usd) AS avg_amount_usd, min(ts) AS first_action_time, max(ts) AS last_action_time
  FROM ledger WHERE action IN ({_ACTION_LIST}) GROUP BY userWallet, action
)"""

ACTION_STATS_SQL = f"WITH {_STATS} SELECT * FROM stats"

ACTION_FREQUENCY_SQL = (
    f"WITH {_STATS} SELECT userWallet, action, "
    f"CAST({_days('first_action_time', 'last_action_time')} AS DOUBLE) / num_actions AS frequency_days FROM stats"
)

ACTION_RECENCY_SQL = (
    f"WITH {_STATS} SELECT userWallet, action, {_days('last_action_time', _AS_OF)} AS last_action_age_days FROM stats"
)


def _pivot_columns(actions, fill: bool) -> str:
    cols = []
    for a in actions:
        total = f"CASE WHEN {a}_n > 0 THEN coalesce({a}_sum, 0.0) END"
        n = f"CASE WHEN {a}_n > 0 THEN CAST({a}_n AS BIGINT) END"
        avg = f"{a}_avg"
        if fill:
            total, n, avg = f"coalesce({total}, 0.0)", f"coalesce({n}, 0)", f"coalesce({avg}, 0.0)"
        cols += [
            f"{total} AS {a}_total_amount_usd",
            f"{n} AS {a}_num_actions",
            f"{avg} AS {a}_avg_amount_usd",
            f"{a}_first AS {a}_first_action_time",
            f"{a}_last AS {a}_last_action_time",
        ]
    return ", ".join(cols)


ACTION_PIVOT_SQL = f"WITH {_WALLET_STATE} SELECT userWallet, {_pivot_columns(config.ACTIONS, False)} FROM state"

FILLED_PIVOT_SQL = f"WITH {_WALLET_STATE} SELECT userWallet, {_pivot_columns(config.ACTIONS, True)} FROM state"

WALLET_ACTION_JOIN_SQL = (
    f"WITH {_WALLET_STATE} SELECT userWallet, CAST(total_transactions AS BIGINT) AS total_transactions, "
    f"first_tx_time, last_tx_time, {_pivot_columns(('deposit', 'borrow', 'repay'), False)} FROM state"
)

REPAY_RATIO_SQL = (
    f"WITH {_FEATURES} SELECT userWallet, repay_total_amount_usd, borrow_total_amount_usd, "
    "repay_to_borrow_ratio_usd FROM features"
)

LIQUIDATION_RATIO_SQL = (
    f"WITH {_FEATURES} SELECT userWallet, liquidationcall_num_actions, borrow_num_actions, liquidation_ratio "
    "FROM features"
)

_VECTOR = "[" + ", ".join(f"CAST({n} AS DOUBLE)" for n in config.CLUSTER_FEATURES) + "]"

FEATURE_VECTORS_SQL = f"WITH {_FEATURES} SELECT userWallet, {_VECTOR} AS features FROM features"

_BOUNDS = f"""{_FEATURES}, bounds AS (
  SELECT {", ".join(f"min(CAST({n} AS DOUBLE)) AS lo{i}, max(CAST({n} AS DOUBLE)) AS hi{i}" for i, n in enumerate(config.CLUSTER_FEATURES))}
  FROM features
)"""

_SCALED_ELEMENTS = ", ".join(
    f"CASE WHEN hi{i} = lo{i} THEN 0.0 ELSE (CAST({n} AS DOUBLE) - lo{i}) / (hi{i} - lo{i}) END"
    for i, n in enumerate(config.CLUSTER_FEATURES)
)

_SCALED = f"""{_BOUNDS}, scaled AS (
  SELECT userWallet, [{_SCALED_ELEMENTS}] AS scaled,
    1000.0 * repay_to_borrow_ratio_usd - 5000.0 * liquidation_ratio + deposit_total_amount_usd / 1e9 AS behavior_proxy
  FROM features, bounds
)"""

SCALED_FEATURES_SQL = f"WITH {_SCALED} SELECT userWallet, scaled FROM scaled"

FEATURE_BOUNDS_SQL = f"""WITH {_BOUNDS}
SELECT CAST(position AS INTEGER) AS position, feature, min_value, max_value FROM (
  {" UNION ALL ".join(f"SELECT {i} AS position, '{n}' AS feature, lo{i} AS min_value, hi{i} AS max_value FROM bounds" for i, n in enumerate(config.CLUSTER_FEATURES))}
)"""

BEHAVIOR_PROXY_SQL = f"WITH {_SCALED} SELECT userWallet, behavior_proxy FROM scaled"

# Density clustering: neighbour pairs by a self-join, core points, the least
# core wallet spread over core-core links by a recursive query, clusters
# numbered by that root, border points to their lowest-numbered core neighbour.
_DENSITY = f"""{_SCALED}, pairs AS (
  SELECT a.userWallet AS w, b.userWallet AS o
  FROM scaled a JOIN scaled b ON list_distance(a.scaled, b.scaled) <= {config.DBSCAN_RADIUS}
), counts AS (
  SELECT w AS userWallet, count(*) AS neighbours FROM pairs GROUP BY w
), core AS (
  SELECT userWallet FROM counts WHERE neighbours >= {config.DBSCAN_MIN_POINTS}
), links AS (
  SELECT p.w, p.o FROM pairs p JOIN core c1 ON p.w = c1.userWallet JOIN core c2 ON p.o = c2.userWallet
), reach(w, r) AS (
  SELECT userWallet, userWallet FROM core
  UNION
  SELECT l.o, reach.r FROM reach JOIN links l ON l.w = reach.w
), roots AS (
  SELECT w AS userWallet, min(r) AS root FROM reach GROUP BY w
), numbered AS (
  SELECT root, CAST(row_number() OVER (ORDER BY root) - 1 AS INTEGER) AS cluster FROM (SELECT DISTINCT root FROM roots)
), core_cluster AS (
  SELECT r.userWallet, r.root, n.cluster FROM roots r JOIN numbered n USING (root)
), border AS (
  SELECT p.w AS userWallet, min(cc.cluster) AS cluster
  FROM pairs p JOIN core_cluster cc ON p.o = cc.userWallet
  WHERE p.w NOT IN (SELECT userWallet FROM core) GROUP BY p.w
), density AS (
  SELECT s.userWallet, s.scaled, s.behavior_proxy, c.neighbours,
    CASE WHEN cc.userWallet IS NOT NULL THEN 'core' WHEN b.userWallet IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    CAST(coalesce(cc.cluster, b.cluster, -1) AS INTEGER) AS cluster
  FROM scaled s JOIN counts c USING (userWallet)
  LEFT JOIN core_cluster cc USING (userWallet) LEFT JOIN border b USING (userWallet)
)"""

DBSCAN_LABELS_SQL = f"WITH RECURSIVE {_DENSITY} SELECT userWallet, cluster FROM density"

DBSCAN_NEIGHBOURS_SQL = f"WITH RECURSIVE {_DENSITY} SELECT userWallet, CAST(neighbours AS BIGINT) AS neighbours FROM density"

DBSCAN_ROLES_SQL = f"WITH RECURSIVE {_DENSITY} SELECT userWallet, role FROM density"

DBSCAN_COMPONENTS_SQL = f"""WITH RECURSIVE {_DENSITY}
SELECT userWallet, root, CAST(count(*) OVER (PARTITION BY root) AS BIGINT) AS size FROM core_cluster"""


def _band_scores(labels_cte: str, groups: str) -> str:
    """Scores of a labelling CTE ``lab(<groups>, userWallet, cluster, behavior_proxy)``."""
    g = f"{groups}, " if groups else ""
    part = f"PARTITION BY {groups}" if groups else ""
    join = " AND ".join([f"l.{x.strip()} = c.{x.strip()}" for x in groups.split(",") if x.strip()] + ["l.cluster = c.cluster"])
    return f"""{labels_cte}, census AS (
  SELECT {g}cluster, count(*) AS wallets, min(userWallet) AS first_wallet,
    min(behavior_proxy) AS pmin, max(behavior_proxy) AS pmax
  FROM lab WHERE cluster <> -1 GROUP BY {g}cluster
), bands AS (
  SELECT *, CAST(row_number() OVER ({part} ORDER BY first_wallet) - 1 AS INTEGER) AS band,
    CAST(count(*) OVER ({part}) AS INTEGER) AS n_clusters
  FROM census
), scored AS (
  SELECT l.*, c.band, c.n_clusters,
    CAST(CASE WHEN c.band IS NULL THEN 0 ELSE floor(least(greatest(
      1000.0 * (c.band + CASE WHEN c.pmax = c.pmin THEN 0.5 ELSE (l.behavior_proxy - c.pmin) / (c.pmax - c.pmin) END)
      / c.n_clusters, 0.0), 1000.0)) END AS INTEGER) AS credit_score
  FROM lab l LEFT JOIN bands c ON {join}
)"""


_DBSCAN_SCORES = _band_scores(
    f"WITH RECURSIVE {_DENSITY}, lab AS (SELECT userWallet, cluster, behavior_proxy FROM density)", ""
)

DBSCAN_SCORES_SQL = f"{_DBSCAN_SCORES} SELECT userWallet, credit_score, cluster FROM scored"

SCORE_EXPLANATION_SQL = f"""{_DBSCAN_SCORES}
SELECT s.userWallet, d.scaled, s.behavior_proxy, d.role, s.cluster,
  CAST((SELECT count(*) FROM bands) AS INTEGER) AS n_clusters, s.band, s.credit_score
FROM scored s JOIN density d USING (userWallet)"""

_LABELS = """WITH lab AS (
  SELECT DISTINCT algorithm, userWallet, cluster, behavior_proxy FROM cluster_labels
)"""

SCORE_CLIP_SQL = f"""{_LABELS}
SELECT userWallet, algorithm, behavior_proxy,
  CAST(floor(least(greatest(behavior_proxy, 0.0), 1000.0)) AS INTEGER) AS clipped FROM lab"""

SCORE_BUCKET_SQL = f"""{_LABELS}, c AS (
  SELECT userWallet, algorithm, CAST(floor(least(greatest(behavior_proxy, 0.0), 1000.0)) AS INTEGER) AS score FROM lab
)
SELECT userWallet, algorithm, score,
  CASE WHEN score < 1000 THEN CAST(score // 100 AS INTEGER) END AS bucket,
  CASE WHEN score < 1000 THEN CAST((score // 100) * 100 AS VARCHAR) || '-' || CAST((score // 100) * 100 + 100 AS VARCHAR) END
    AS score_range
FROM c"""

_GIVEN = _band_scores(_LABELS, "algorithm")

CLUSTER_CENSUS_SQL = f"{_GIVEN} SELECT algorithm, cluster, wallets, first_wallet FROM census"

CLUSTER_PROXY_RANGE_SQL = f"{_GIVEN} SELECT algorithm, cluster, pmin AS min_proxy, pmax AS max_proxy FROM census"

SCORE_BANDS_SQL = f"""{_GIVEN}
SELECT algorithm, cluster, n_clusters, band, 1000.0 * band / n_clusters AS low, 1000.0 * (band + 1) / n_clusters AS high
FROM bands"""

SCORES_GIVEN_LABELS_SQL = f"{_GIVEN} SELECT algorithm, userWallet, credit_score, cluster FROM scored"

SCORE_IN_BAND_SQL = f"""{_band_scores(_LABELS.replace("FROM cluster_labels", "FROM cluster_labels WHERE algorithm = 'dbscan'"), "algorithm")}
SELECT userWallet, cluster, behavior_proxy, band, credit_score FROM scored"""

CLUSTER_BAND_SUMMARY_SQL = f"""{_GIVEN}
SELECT b.algorithm, b.cluster, b.wallets, b.first_wallet, b.band,
  1000.0 * b.band / b.n_clusters AS low, 1000.0 * (b.band + 1) / b.n_clusters AS high,
  b.pmin AS min_proxy, b.pmax AS max_proxy, min(s.credit_score) AS min_score, max(s.credit_score) AS max_score
FROM bands b JOIN scored s ON s.algorithm = b.algorithm AND s.cluster = b.cluster
GROUP BY ALL"""

_PROXY_ORDER = _GIVEN.replace(
    "min(behavior_proxy) AS pmin,", "min(behavior_proxy) AS pmin, avg(behavior_proxy) AS mean_proxy,"
).replace("ORDER BY first_wallet", "ORDER BY mean_proxy, first_wallet")

SCORES_PROXY_ORDER_SQL = f"{_PROXY_ORDER} SELECT algorithm, userWallet, credit_score, cluster FROM scored"

_HISTOGRAM = """, buckets AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(10))"""

SCORE_HISTOGRAM_SQL = f"""{_GIVEN}{_HISTOGRAM}
SELECT b.bucket, CAST(b.bucket * 100 AS VARCHAR) || '-' || CAST(b.bucket * 100 + 100 AS VARCHAR) AS score_range,
  CAST(count(s.userWallet) AS BIGINT) AS wallets
FROM buckets b LEFT JOIN scored s
  ON s.algorithm = 'kmeans' AND s.credit_score >= b.bucket * 100 AND s.credit_score < b.bucket * 100 + 100
GROUP BY b.bucket ORDER BY b.bucket"""

SCORE_HISTOGRAM_ALL_SQL = f"""{_GIVEN}{_HISTOGRAM}, algos AS (SELECT DISTINCT algorithm FROM lab)
SELECT a.algorithm, b.bucket, CAST(b.bucket * 100 AS VARCHAR) || '-' || CAST(b.bucket * 100 + 100 AS VARCHAR) AS score_range,
  CAST(count(s.userWallet) AS BIGINT) AS wallets
FROM algos a CROSS JOIN buckets b LEFT JOIN scored s
  ON s.algorithm = a.algorithm AND s.credit_score >= b.bucket * 100 AND s.credit_score < b.bucket * 100 + 100
GROUP BY a.algorithm, b.bucket ORDER BY a.algorithm, b.bucket"""

SCORES_HEAD_SQL = f"""{_GIVEN}
SELECT algorithm, CAST(rank AS INTEGER) AS rank, userWallet, credit_score, cluster FROM (
  SELECT *, row_number() OVER (PARTITION BY algorithm ORDER BY userWallet) AS rank FROM scored
) WHERE rank <= 5"""

SCORES_SIDE_BY_SIDE_SQL = f"""{_GIVEN}, wide AS (
  SELECT userWallet,
    max(credit_score) FILTER (WHERE algorithm = 'kmeans') AS kmeans_score,
    max(credit_score) FILTER (WHERE algorithm = 'dbscan') AS dbscan_score,
    max(credit_score) FILTER (WHERE algorithm = 'gmm') AS gmm_score
  FROM scored GROUP BY userWallet
)
SELECT *, CAST(greatest(kmeans_score, dbscan_score, gmm_score) - least(kmeans_score, dbscan_score, gmm_score) AS INTEGER)
  AS spread FROM wide"""

CLUSTER_PROFILE_SQL = f"""WITH {_FEATURES}, lab AS (
  SELECT DISTINCT algorithm, userWallet, cluster, behavior_proxy FROM cluster_labels
), j AS (
  SELECT l.algorithm, l.cluster, l.userWallet, l.behavior_proxy, f.userWallet AS fw,
    {", ".join(f"CAST(f.{n} AS DOUBLE) AS f{i}" for i, n in enumerate(config.CLUSTER_FEATURES))}
  FROM lab l LEFT JOIN features f USING (userWallet)
)
SELECT algorithm, cluster, count(*) AS wallets, count(fw) AS matched,
  CASE WHEN count(fw) > 0 THEN [{", ".join(f"avg(f{i})" for i in range(len(config.CLUSTER_FEATURES)))}] END
    AS mean_features,
  avg(behavior_proxy) AS mean_proxy
FROM j GROUP BY algorithm, cluster"""


# Validation: the same staged payload fields as the ledger rows, over all documents.
_CHECKED = "is_obj AND NOT coalesce(action = 'liquidationcall', false)"


def _valid_number(prefix: str) -> str:
    return f"({prefix}_t IS NOT NULL AND {prefix}_t <> 'NULL' AND {_value_number(f'{prefix}_t', f'{prefix}_s')} IS NOT NULL)"


_FLAGS = f"""{_EXTRACTED}, flags AS (
  SELECT doc_id, userWallet, action,
    userWallet IS NULL AS null_wallet,
    "timestamp" IS NULL AS null_time,
    NOT coalesce(action IN ({_ACTION_LIST}), false) AS unlisted_action,
    NOT is_obj AS bad_payload,
    {_CHECKED} AND NOT {_valid_number('amount')} AS bad_amount,
    {_CHECKED} AND NOT {_valid_number('price')} AS bad_price,
    {_CHECKED} AND (symbol_t IS NULL OR symbol_t = 'NULL') AS no_symbol
  FROM extracted
)"""

_REASON_LIST = "list_sort(list_filter([" + ", ".join(
    f"CASE WHEN {c} THEN '{c}' END" for c in config.QUARANTINE_CODES
) + "], lambda x: x IS NOT NULL))"

QUARANTINE_SQL = f"""WITH {_FLAGS}
SELECT doc_id, userWallet, action, {_REASON_LIST} AS reasons FROM flags WHERE len({_REASON_LIST}) > 0"""

QUALITY_REPORT_SQL = f"""WITH {_FLAGS}
SELECT 'total_rows' AS "check", CAST(count(*) AS BIGINT) AS rows FROM lending_tx
UNION ALL SELECT 'exact_repeat', CAST((SELECT count(*) FROM lending_tx) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lending_tx)) AS BIGINT)
UNION ALL {" UNION ALL ".join(f"SELECT '{c}', CAST(count(*) FILTER (WHERE {c}) AS BIGINT) FROM flags" for c in config.QUARANTINE_CODES)}"""

REPEATED_HASHES_SQL = """SELECT txHash, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT userWallet) AS BIGINT) AS wallets,
  list_sort(list_distinct(coalesce(list(action) FILTER (WHERE action IS NOT NULL), []))) AS actions
FROM lending_tx WHERE txHash IS NOT NULL GROUP BY txHash HAVING count(*) >= 2"""

_CURRENT_DOCS = """current_docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updatedAt DESC) AS rn
    FROM (SELECT * FROM lending_tx UNION ALL SELECT * FROM lending_tx_updates)
  ) WHERE rn = 1
)"""

LATEST_DOCUMENTS_SQL = f"WITH {_CURRENT_DOCS} SELECT * FROM current_docs"

_CURRENT_COLUMNS = ", ".join(
    ["userWallet", "total_transactions", "num_unique_assets", "wallet_age_days"]
    + [f"{a}_{c}" for a in ("deposit", "borrow", "repay")
       for c in ("total_amount_usd", "num_actions", "frequency_days", "last_action_age_days")]
    + ["liquidationcall_num_actions", "repay_to_borrow_ratio_usd", "liquidation_ratio"]
)

CURRENT_FEATURES_SQL = (
    f"WITH {_CURRENT_DOCS}, "
    + _FEATURES.replace("  FROM lending_tx\n), fields AS (", "  FROM current_docs\n), fields AS (")
    + f" SELECT {_CURRENT_COLUMNS} FROM features"
)

_SNAPSHOTS = "(VALUES " + ", ".join(
    f"(TIMESTAMPTZ '2023-{m:02d}-01 00:00:00+00')" for m in range(2, 8)
) + ") AS s(as_of)"

SNAPSHOT_FEATURES_SQL = f"""WITH {_LEDGER}, snap AS (
  SELECT s.as_of, l.* FROM ledger l JOIN {_SNAPSHOTS} ON l.ts < s.as_of
), state AS ({_state("snap", "as_of, userWallet")}), features AS (
  SELECT {_feature_columns("as_of", "as_of, userWallet")} FROM state
)
SELECT as_of, userWallet, {_VECTOR} AS features FROM features"""

SCALED_USD_SQL = f"""WITH {_LEDGER}, l AS (
  SELECT *, row_number() OVER () AS rid,
    upper(nfc_normalize(regexp_replace(asset, '^\\s+|\\s+$', '', 'g'))) AS canon
  FROM ledger
), m AS (
  SELECT l.rid, arg_max(r.decimals, r.listed_at) AS decimals
  FROM l JOIN reserve_assets r
    ON r.symbol = l.canon AND r.listed_at <= l.ts AND (r.delisted_at IS NULL OR l.ts < r.delisted_at)
  GROUP BY l.rid
)
SELECT l.doc_id, l.userWallet, l.ts, l.asset, CAST(m.decimals AS INTEGER) AS decimals,
  l.amount / pow(10.0, m.decimals) AS tokens, l.amount / pow(10.0, m.decimals) * l.price_usd AS usd_scaled
FROM l LEFT JOIN m USING (rid)"""
