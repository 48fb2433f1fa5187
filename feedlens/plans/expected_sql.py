"""Expected results in SQL (DuckDB dialect) for the jobs plain SQL can state.

Each entry reads the raw tables, registered as views under their names, and
returns the same columns as the job of that name with the default
parameters (Hindi, end 2024-05-01 00:00 UTC, 30 training and 3 test days).
Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

# Closed event windows of the default run.
TRAIN = "ts BETWEEN TIMESTAMPTZ '2024-03-29 00:00:00+00' AND TIMESTAMPTZ '2024-04-28 00:00:00+00'"
TEST = "ts BETWEEN TIMESTAMPTZ '2024-04-28 00:00:00+00' AND TIMESTAMPTZ '2024-05-01 00:00:00+00'"
LAST_30 = "ts BETWEEN TIMESTAMPTZ '2024-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-05-01 00:00:00+00'"
WINDOWS = {"train": TRAIN, "test": TEST}


def referrer_class(x: str) -> str:
    t = f"replace(lower({x}), 'trending_', '')"
    return f"""CASE
      WHEN starts_with({t}, 'trendingfeed') THEN CASE WHEN contains({t}, 'suggested') THEN 'trendingfeed_suggested' ELSE 'trendingfeed' END
      WHEN starts_with({t}, 'videofeed') THEN CASE WHEN contains({t}, 'suggested') THEN 'videofeed_suggested' ELSE 'videofeed' END
      WHEN starts_with({t}, 'bucket') THEN 'bucket'
      WHEN starts_with({t}, 'profilepost') THEN 'profilepost'
      WHEN starts_with({t}, 'tagfeed') OR starts_with({t}, 'trendingtagfeed') OR starts_with({t}, 'freshtagfeed') OR starts_with({t}, 'videotagfeed') THEN 'tagfeed'
      ELSE 'others' END"""


def catalog(ct: str) -> str:
    return f"""cat_{ct} AS (
  SELECT post_id, tag_id FROM (
    SELECT post_id, tag_id, row_number() OVER (PARTITION BY post_id ORDER BY n DESC, tag_id IS NULL, tag_id) AS rn
    FROM (SELECT post_id, tag_id, count(*) AS n FROM posts
          WHERE {TRAIN} AND language = 'Hindi' AND compose_type = '{ct}' GROUP BY post_id, tag_id))
  WHERE rn = 1)"""


def clean(win: str, name: str) -> str:
    return f"""{name} AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(post_id AS VARCHAR) AS post_id, ts, duration,
         coalesce(percentage, 0.0) AS percentage, coalesce(repeat_count, 0) AS repeat_count
  FROM plays WHERE {win}
    AND (percentage IS NULL OR percentage BETWEEN 0 AND 100)
    AND (duration IS NULL OR duration BETWEEN 0 AND 100000)
    AND (repeat_count IS NULL OR repeat_count BETWEEN 0 AND 100000))"""


def modal(clean_name: str, name: str) -> str:
    return f"""{name} AS (
  SELECT post_id, duration, coalesce(duration IS NOT NULL AND duration >= 5, false) AS kept FROM (
    SELECT post_id, duration, row_number() OVER (PARTITION BY post_id ORDER BY n DESC, duration IS NULL, duration) AS rn
    FROM (SELECT post_id, duration, count(*) AS n FROM {clean_name}
          WHERE post_id IN (SELECT post_id FROM cat_video) GROUP BY post_id, duration))
  WHERE rn = 1)"""


THRESHOLD = """CASE
      WHEN d BETWEEN 5 AND 19 THEN ((d - 5) * 3.7189182474712084) / 15 + 10.95394866571609
      WHEN d BETWEEN 20 AND 34 THEN ((d - 20) * 7.005242627404698) / 15 + 20.989031673191437
      WHEN d BETWEEN 35 AND 49 THEN ((d - 35) * 9.664034032498712) / 15 + 30.722644851502906
      WHEN d BETWEEN 50 AND 63 THEN ((d - 50) * 17.073812758946673) / 13 + 34.34993065881188
      WHEN d > 63 THEN 50 END"""


def outcomes(clean_name: str, modal_name: str, name: str) -> str:
    return f"""{name} AS (
  SELECT user_id, post_id, ts, d AS duration, w AS watched_seconds,
         (repeat_count > 1 OR (repeat_count > 0 AND d * (percentage / 100.0) > 1)) AS replay,
         coalesce(w > {THRESHOLD}, false) AS qualifies, (w < 5) AS skip
  FROM (SELECT c.user_id, c.post_id, c.ts, c.percentage, c.repeat_count, m.duration AS d,
               m.duration * (c.repeat_count + c.percentage / 100.0) AS w
        FROM {clean_name} c JOIN {modal_name} m ON c.post_id = m.post_id WHERE m.kept))"""


def labels(outcomes_name: str, name: str) -> str:
    return f"""{name} AS (
  SELECT l.user_id, l.post_id, c.tag_id, l.first_ts, l.is_vp_succ, l.is_vp_succ2, l.is_vp_skip
  FROM (SELECT user_id, post_id, min(ts) AS first_ts, bool_or(replay) AS is_vp_succ,
               sum(CASE WHEN qualifies THEN 1 ELSE 0 END) = 1 AS is_vp_succ2, bool_or(skip) AS is_vp_skip
        FROM {outcomes_name} GROUP BY user_id, post_id) l JOIN cat_video c ON l.post_id = c.post_id)"""


def engagement(win: str, ct: str, name: str) -> str:
    return f"""{name} AS (
  SELECT e.user_id, e.post_id, c.tag_id,
         bool_or(e.name = 'Post Like') AS is_like, bool_or(e.name = 'Post Shared-V2') AS is_share,
         bool_or(e.name = 'Favourites') AS is_fav,
         {referrer_class("first(e.referrer ORDER BY e.ts, e.referrer) FILTER (WHERE e.referrer IS NOT NULL)")} AS referrer
  FROM engagements e JOIN cat_{ct} c ON e.post_id = c.post_id
  WHERE e.{win} GROUP BY e.user_id, e.post_id, c.tag_id)"""


def views(win: str, name: str) -> str:
    return f"""{name} AS (
  SELECT v.user_id, v.post_id, c.tag_id,
         {referrer_class("first(v.referrer ORDER BY v.ts, v.referrer)")} AS referrer
  FROM post_views v JOIN cat_image c ON v.post_id = c.post_id
  WHERE v.{win} AND v.lang = 'Hindi' AND v.referrer IS NOT NULL
  GROUP BY v.user_id, v.post_id, c.tag_id)"""


def popups(win: str, name: str) -> str:
    return f"""{name} AS (
  SELECT p.user_id, p.post_id, c.tag_id,
         {referrer_class("first(p.referrer ORDER BY p.ts, p.referrer) FILTER (WHERE p.referrer IS NOT NULL)")} AS referrer,
         true AS is_lpo
  FROM (SELECT CAST(distinct_id AS VARCHAR) AS user_id, CAST(post_id AS VARCHAR) AS post_id, ts, referrer
        FROM popup_opens) p JOIN cat_image c ON p.post_id = c.post_id
  WHERE p.{win} GROUP BY p.user_id, p.post_id, c.tag_id)"""


PRICES = """prices AS (
  SELECT u.id AS user_id, coalesce(CAST(round((pl.p1 + pl.p2) / 2.0) AS BIGINT), pl.p1, pl.p2) AS average_price
  FROM users u LEFT JOIN (
    SELECT lower(replace(model_name, ' ', '')) AS k, min(price_1) AS p1, min(price_2) AS p2
    FROM phone_prices WHERE model_name IS NOT NULL GROUP BY 1) pl
  ON lower(replace(u.phone_model, ' ', '')) = pl.k),
price_buckets AS (
  SELECT user_id, average_price,
         CASE WHEN average_price IS NULL THEN '-1' ELSE CAST(
           (average_price >= 7649)::INT + (average_price >= 9499)::INT
           + (average_price >= 11245)::INT + (average_price >= 14295)::INT AS VARCHAR) END AS price_bucket
  FROM prices)"""

LOCATIONS = """locations AS (
  SELECT u.id AS user_id, coalesce(cb.b, sb.b, 'others') AS location_bucket
  FROM users u
  LEFT JOIN (SELECT city, state, country, min(location_bucket) AS b FROM city_buckets GROUP BY ALL) cb
    ON coalesce(u.city, 'nocity') = cb.city AND coalesce(u.state, 'nostate') = cb.state
       AND coalesce(u.country, 'nocountry') = cb.country
  LEFT JOIN (SELECT state, country, min(location_bucket) AS b FROM state_buckets GROUP BY ALL) sb
    ON coalesce(u.state, 'nostate') = sb.state AND coalesce(u.country, 'nocountry') = sb.country)"""


def action_time(ts: str) -> str:
    s = f"(CAST(floor(epoch({ts})) AS BIGINT) + 19800)"
    hour = f"(({s} % 86400) // 3600)"
    bucket = " + ".join(f"({hour} >= {b})::INT" for b in (6, 9, 11, 14, 16, 20, 22))
    return f"(CAST({bucket} AS VARCHAR) || '_' || CAST((({s} // 86400) + 4) % 7 + 1 AS VARCHAR))"


def video_base() -> str:
    parts = [catalog("video"), PRICES, LOCATIONS]
    selects = []
    for split, win in WINDOWS.items():
        parts += [clean(win, f"clean_{split}"), modal(f"clean_{split}", f"modal_{split}"),
                  outcomes(f"clean_{split}", f"modal_{split}", f"out_{split}"),
                  labels(f"out_{split}", f"lab_{split}"),
                  engagement(win, "video", f"eng_{split}")]
        selects.append(f"""SELECT '{split}' AS split, l.user_id, l.post_id, l.tag_id, l.is_vp_succ, l.is_vp_succ2,
         l.is_vp_skip, e.is_like, e.is_share, e.is_fav, lo.location_bucket,
         {action_time('l.first_ts')} AS action_time_bucket, coalesce(pb.price_bucket, '-1') AS price_bucket
  FROM lab_{split} l
  LEFT JOIN eng_{split} e ON l.user_id = e.user_id AND l.post_id = e.post_id AND l.tag_id = e.tag_id
  LEFT JOIN locations lo ON l.user_id = lo.user_id
  LEFT JOIN price_buckets pb ON l.user_id = pb.user_id""")
    parts.append("video_base AS (\n  " + "\n  UNION ALL\n  ".join(selects) + ")")
    return ",\n".join(parts)


def image_base() -> str:
    parts = [catalog("image")]
    selects = []
    for split, win in WINDOWS.items():
        parts += [views(win, f"views_{split}"), engagement(win, "image", f"ieng_{split}"),
                  popups(win, f"pop_{split}")]
        selects.append(f"""SELECT '{split}' AS split, user_id, post_id, max(tag_id) AS tag_id,
         coalesce(max(CASE WHEN side = 1 THEN referrer END), max(CASE WHEN side = 2 THEN referrer END),
                  max(CASE WHEN side = 3 THEN referrer END)) AS referrer,
         bool_or(CASE WHEN side = 2 THEN is_like END) AS is_like,
         bool_or(CASE WHEN side = 2 THEN is_share END) AS is_share,
         bool_or(CASE WHEN side = 2 THEN is_fav END) AS is_fav,
         bool_or(CASE WHEN side = 3 THEN is_lpo END) AS is_lpo
  FROM (SELECT user_id, post_id, tag_id, referrer, NULL::BOOLEAN AS is_like, NULL::BOOLEAN AS is_share,
               NULL::BOOLEAN AS is_fav, NULL::BOOLEAN AS is_lpo, 1 AS side FROM views_{split}
        UNION ALL SELECT user_id, post_id, tag_id, referrer, is_like, is_share, is_fav, NULL, 2 FROM ieng_{split}
        UNION ALL SELECT user_id, post_id, tag_id, referrer, NULL, NULL, NULL, is_lpo, 3 FROM pop_{split})
  GROUP BY user_id, post_id""")
    parts.append("image_base AS (\n  " + "\n  UNION ALL\n  ".join(selects) + ")")
    return ",\n".join(parts)


def labelled(base: str = "video_base", label: str = "is_like", context: str = "price_bucket") -> str:
    return f"""labelled AS (
  SELECT split, user_id, post_id, tag_id, {context} AS context,
         CAST(CASE WHEN {label} THEN 1 ELSE 0 END AS INTEGER) AS score FROM {base})"""


SUPPORT = """train_rows AS (SELECT user_id, post_id, tag_id, context, score FROM labelled WHERE split = 'train'),
kept_posts AS (SELECT post_id FROM train_rows GROUP BY post_id HAVING count(*) >= 5000 AND sum(score) >= 100),
r1 AS (SELECT * FROM train_rows WHERE post_id IN (SELECT post_id FROM kept_posts)),
kept_users AS (SELECT user_id FROM r1 GROUP BY user_id HAVING count(*) >= 10 AND sum(score) >= 2),
r2 AS (SELECT * FROM r1 WHERE user_id IN (SELECT user_id FROM kept_users)),
kept_ctx AS (SELECT context FROM r2 WHERE context IS NOT NULL GROUP BY context HAVING count(*) >= 10 AND sum(score) >= 2),
filtered AS (SELECT * FROM r2 WHERE context IN (SELECT context FROM kept_ctx)),
restricted AS (
  SELECT user_id, post_id, tag_id, context, score FROM labelled
  WHERE split = 'test' AND post_id IN (SELECT post_id FROM filtered)
    AND user_id IN (SELECT user_id FROM filtered) AND context IN (SELECT context FROM filtered)),
vocab AS (
  SELECT feature_name, row_number() OVER (ORDER BY feature_name) AS mapping FROM (
    SELECT DISTINCT '1_post_' || post_id AS feature_name FROM filtered
    UNION SELECT DISTINCT '2_user_' || user_id FROM filtered
    UNION SELECT DISTINCT '3_priceBucket_' || context FROM filtered WHERE context IS NOT NULL)),
encoded AS (
  SELECT r.split, r.user_id, r.post_id, r.score, vu.mapping AS user_mapping, vp.mapping AS post_mapping,
         vc.mapping AS context_mapping
  FROM (SELECT 'train' AS split, * FROM filtered UNION ALL SELECT 'test', * FROM restricted) r
  JOIN vocab vu ON vu.feature_name = '2_user_' || r.user_id
  JOIN vocab vp ON vp.feature_name = '1_post_' || r.post_id
  JOIN vocab vc ON vc.feature_name = '3_priceBucket_' || r.context)"""

VIDEO_DATA = "WITH " + video_base() + ",\n" + labelled() + ",\n" + SUPPORT

VECTORS = """vectors AS (
  SELECT model, kind, entity_id, bias, CAST(tu AS FLOAT[]) AS to_user, CAST(tp AS FLOAT[]) AS to_post,
         CAST(tc AS FLOAT[]) AS to_context
  FROM (SELECT DISTINCT model, kind, entity_id, bias, to_user, to_post, to_context,
               TRY_CAST(to_user AS DOUBLE[]) AS tu, TRY_CAST(to_post AS DOUBLE[]) AS tp,
               TRY_CAST(to_context AS DOUBLE[]) AS tc FROM ffm_vectors)
  WHERE bias IS NOT NULL
    AND (to_user IS NULL OR (len(tu) = 32 AND list_count(tu) = 32 AND list_bool_and(list_transform(tu, lambda x: isfinite(x) AND abs(x) <= 3.4028234663852886e38))))
    AND (to_post IS NULL OR (len(tp) = 32 AND list_count(tp) = 32 AND list_bool_and(list_transform(tp, lambda x: isfinite(x) AND abs(x) <= 3.4028234663852886e38))))
    AND (to_context IS NULL OR (len(tc) = 32 AND list_count(tc) = 32 AND list_bool_and(list_transform(tc, lambda x: isfinite(x) AND abs(x) <= 3.4028234663852886e38))))
    AND ((kind = 'global')
         OR (kind = 'user' AND entity_id IS NOT NULL AND to_post IS NOT NULL AND to_context IS NOT NULL)
         OR (kind = 'post' AND entity_id IS NOT NULL AND to_user IS NOT NULL AND to_context IS NOT NULL)
         OR (kind = 'context' AND entity_id IS NOT NULL AND to_user IS NOT NULL AND to_post IS NOT NULL)))"""


def dot(a: str, b: str) -> str:
    return f"list_inner_product(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[]))"


def catalog_scores(model: str, content_type: str = "video") -> str:
    """(request_id, post_id, logit, score, seen) for warm requests of one model."""
    return f"""scores_{model} AS (
  SELECT r.request_id, p.entity_id AS post_id, logit, 1 / (1 + exp(-logit)) AS score,
         list_contains(r.seen_posts, p.entity_id) AS seen
  FROM (SELECT r.*, u.bias AS wu, u.to_post AS up, u.to_context AS uc, c.bias AS wc, c.to_user AS cu,
               c.to_post AS cp,
               CASE WHEN r.normalize THEN 0.5 ELSE 1.0 END AS a,
               CASE WHEN r.normalize THEN 0.7071067811865475 ELSE 1.0 END AS b
        FROM feed_requests r
        JOIN vectors u ON u.model = '{model}' AND u.kind = 'user' AND u.entity_id = r.user_id
        JOIN vectors c ON c.model = '{model}' AND c.kind = 'context' AND c.entity_id = r.context
        WHERE r.content_type = '{content_type}' AND u.bias <> -10000) r
  JOIN vectors p ON p.model = '{model}' AND p.kind = 'post',
  LATERAL (SELECT 0.1 + r.b * (r.wu + p.bias + r.wc)
                  + r.a * ({dot('r.up', 'p.to_user')} + {dot('r.uc', 'r.cu')} + {dot('p.to_context', 'r.cp')}) AS logit))"""


def recommend_cte(model: str, k: int = 5500) -> str:
    return f"""top_{model} AS (
  SELECT request_id, post_id, score, rank FROM (
    SELECT request_id, post_id, score,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY logit DESC, post_id) AS INTEGER) AS rank
    FROM scores_{model} WHERE NOT seen) WHERE rank <= {k})"""


def rank_feed_sql(objectives: dict[str, str], content_type: str, k: int | None = 6000) -> str:
    ctes = [VECTORS]
    for model in objectives.values():
        ctes += [catalog_scores(model, content_type), recommend_cte(model)]
    union = " UNION ".join(f"SELECT request_id, post_id FROM top_{m}" for m in objectives.values())
    ctes.append(f"cands AS ({union})")
    cols, joins, terms_mul, terms_add = [], [], [], []
    for o, m in objectives.items():
        cols.append(f"coalesce(s_{o}.score, 0.0) AS {o}_score")
        joins.append(f"LEFT JOIN scores_{m} s_{o} ON s_{o}.request_id = c.request_id AND s_{o}.post_id = c.post_id")
        t = f"(pow(coalesce(s_{o}.score, 0.0), r.m_{o}) + r.c_{o})"
        terms_mul.append(t)
    combined = f"CASE WHEN r.op = 'mul' THEN {' * '.join(terms_mul)} ELSE {' + '.join(terms_mul)} END"
    ctes.append(f"""blended AS (
  SELECT c.request_id, c.post_id, {combined} AS combined_score, {', '.join(cols)}
  FROM cands c JOIN feed_requests r ON r.request_id = c.request_id {' '.join(joins)})""")
    if k is None:
        return "WITH " + ",\n".join(ctes) + "\nSELECT request_id, post_id, combined_score FROM blended"
    names = ", ".join(f"{o}_score" for o in objectives)
    return "WITH " + ",\n".join(ctes) + f"""
SELECT request_id, rank, post_id, combined_score, {names} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY combined_score DESC, post_id) AS INTEGER) AS rank
  FROM blended) WHERE rank <= {k}"""


VIDEO_OBJECTIVES = {"like": "video_like", "share": "video_share", "fav": "video_fav", "vplay": "video_vplay"}
IMAGE_OBJECTIVES = {"like": "image_like", "share": "image_share", "fav": "image_fav", "lpo": "image_lpo"}

SIMILAR_CONTEXTS = "WITH " + VECTORS + """,
ctx AS (SELECT model, entity_id, CAST(to_post AS DOUBLE[]) AS v FROM vectors
        WHERE kind = 'context' AND list_inner_product(CAST(to_post AS DOUBLE[]), CAST(to_post AS DOUBLE[])) <> 0)
SELECT model, context, rank, similar_context, cosine FROM (
  SELECT q.model, q.entity_id AS context, c.entity_id AS similar_context,
         list_inner_product(q.v, c.v) / (sqrt(list_inner_product(q.v, q.v)) * sqrt(list_inner_product(c.v, c.v))) AS cosine,
         CAST(row_number() OVER (PARTITION BY q.model, q.entity_id ORDER BY
             list_inner_product(q.v, c.v) / (sqrt(list_inner_product(q.v, q.v)) * sqrt(list_inner_product(c.v, c.v))) DESC,
             c.entity_id) AS INTEGER) AS rank
  FROM ctx q JOIN ctx c ON q.model = c.model) WHERE rank <= 10"""


EXPECTED_SQL: dict[str, str] = {
    "scan_event_window": f"SELECT * FROM plays WHERE {LAST_30}",
    "temporal_split": f"SELECT 'train' AS split, * FROM plays WHERE {TRAIN} UNION ALL SELECT 'test', * FROM plays WHERE {TEST}",
    "clean_plays": "WITH " + clean(TRAIN, "c") + " SELECT * FROM c",
    "post_catalog": "WITH " + catalog("video") + " SELECT * FROM cat_video",
    "modal_duration": "WITH " + catalog("video") + ",\n" + clean(TRAIN, "c") + ",\n" + modal("c", "m") + " SELECT * FROM m",
    "play_outcomes": "WITH " + catalog("video") + ",\n" + clean(TRAIN, "c") + ",\n" + modal("c", "m") + ",\n"
                     + outcomes("c", "m", "o") + " SELECT * FROM o",
    "play_labels": "WITH " + catalog("video") + ",\n" + clean(TRAIN, "c") + ",\n" + modal("c", "m") + ",\n"
                   + outcomes("c", "m", "o") + ",\n" + labels("o", "l") + " SELECT * FROM l",
    "action_time_buckets": "WITH " + catalog("video") + ",\n" + clean(TRAIN, "c") + ",\n" + modal("c", "m") + ",\n"
                           + outcomes("c", "m", "o") + ",\n" + labels("o", "l")
                           + f" SELECT user_id, post_id, first_ts, {action_time('first_ts')} AS action_time_bucket FROM l",
    "engagement_flags": "WITH " + catalog("video") + ",\n" + engagement(TRAIN, "video", "e") + " SELECT * FROM e",
    "referrer_classes": f"""SELECT raw_referrer, {referrer_class('raw_referrer')} AS referrer_class FROM (
        SELECT referrer AS raw_referrer FROM engagements UNION SELECT referrer FROM post_views
        UNION SELECT referrer FROM popup_opens)""",
    "dedupe_views": "WITH " + catalog("image") + ",\n" + views(TRAIN, "v") + " SELECT * FROM v",
    "popup_flags": "WITH " + catalog("image") + ",\n" + popups(TRAIN, "p") + " SELECT * FROM p",
    "user_price_buckets": "WITH " + PRICES + " SELECT * FROM price_buckets",
    "user_location_buckets": "WITH " + LOCATIONS + " SELECT * FROM locations",
    "video_base_table": "WITH " + video_base() + " SELECT * FROM video_base",
    "image_base_table": "WITH " + image_base() + " SELECT * FROM image_base",
    "labelled_rows": "WITH " + video_base() + ",\n" + labelled() + " SELECT * FROM labelled",
    "action_time_label_rates": "WITH " + video_base() + """
        SELECT action_time_bucket, count(*) AS n_pairs,
               avg(CASE WHEN is_vp_succ THEN 1.0 ELSE 0.0 END) AS succ_rate,
               avg(CASE WHEN is_vp_succ2 THEN 1.0 ELSE 0.0 END) AS succ2_rate,
               avg(CASE WHEN is_vp_skip THEN 1.0 ELSE 0.0 END) AS skip_rate,
               avg(CASE WHEN is_like THEN 1.0 ELSE 0.0 END) AS like_rate
        FROM video_base WHERE split = 'train' GROUP BY action_time_bucket""",
    "entity_support": VIDEO_DATA + """
        SELECT entity, value, n_rows, n_pos,
               value IS NOT NULL AND n_rows >= min_rows AND n_pos >= min_pos AS kept FROM (
          SELECT 'post' AS entity, post_id AS value, count(*) AS n_rows, CAST(sum(score) AS BIGINT) AS n_pos,
                 5000 AS min_rows, 100 AS min_pos FROM train_rows GROUP BY post_id
          UNION ALL SELECT 'user', user_id, count(*), CAST(sum(score) AS BIGINT), 10, 2 FROM train_rows GROUP BY user_id
          UNION ALL SELECT 'context', context, count(*), CAST(sum(score) AS BIGINT), 10, 2 FROM train_rows GROUP BY context)""",
    "support_filter": VIDEO_DATA + " SELECT user_id, post_id, tag_id, context, score FROM filtered",
    "restrict_to_train": VIDEO_DATA + " SELECT * FROM restricted",
    "build_vocabulary": VIDEO_DATA + " SELECT * FROM vocab",
    "encode_features": VIDEO_DATA + " SELECT * FROM encoded",
    "ffm_text_lines": VIDEO_DATA + """ SELECT split, user_id, post_id,
        CAST(score AS VARCHAR) || ' 0:' || user_mapping || ':1 1:' || post_mapping || ':1 2:' || context_mapping || ':1 ' AS line
        FROM encoded""",
    "random_split": VIDEO_DATA + """ SELECT user_id, post_id, context, score,
        CASE WHEN substr(md5('9745:' || user_id || ':' || post_id), 1, 8) <= '33333333' THEN 'test' ELSE 'train' END AS part
        FROM train_rows""",
    "top_posts": VIDEO_DATA + """ SELECT CAST(row_number() OVER (ORDER BY n_pos DESC, post_id) AS INTEGER) AS rank,
        post_id, n_pos, n_rows FROM (SELECT post_id, CAST(sum(score) AS BIGINT) AS n_pos, count(*) AS n_rows
        FROM train_rows GROUP BY post_id) QUALIFY rank <= 5""",
    "parse_model_vectors": "WITH " + VECTORS + " SELECT * FROM vectors",
    "score_catalog": "WITH " + VECTORS + ",\n" + catalog_scores("video_like")
                     + " SELECT request_id, post_id, logit, score FROM scores_video_like",
    "recommend": "WITH " + VECTORS + ",\n" + catalog_scores("video_like") + ",\n" + recommend_cte("video_like")
                 + " SELECT request_id, rank, post_id, score FROM top_video_like",
    "rank_feed_video": rank_feed_sql(VIDEO_OBJECTIVES, "video"),
    "rank_feed_image": rank_feed_sql(IMAGE_OBJECTIVES, "image"),
    "blend_scores": rank_feed_sql(VIDEO_OBJECTIVES, "video", None),
    "similar_contexts": SIMILAR_CONTEXTS,
}


def label_rates_sql() -> str:
    """Positive rates per label and context value, plus an 'all' row per label."""
    video_labels = ("is_vp_succ", "is_vp_succ2", "is_vp_skip", "is_like", "is_share", "is_fav")
    image_labels = ("is_like", "is_share", "is_fav", "is_lpo")
    parts = []
    for ct, base, labels_, contexts in (("video", "video_base", video_labels,
                                          ("price_bucket", "location_bucket", "action_time_bucket")),
                                         ("image", "image_base", image_labels, ("referrer",))):
        for lb in labels_:
            y = f"CASE WHEN {lb} THEN 1 ELSE 0 END"
            parts.append(f"SELECT '{ct}' AS content_type, '{lb}' AS label, 'all' AS context_name, "
                         f"NULL::VARCHAR AS context_value, count(*) AS n_rows, CAST(sum({y}) AS BIGINT) AS n_pos "
                         f"FROM {base} WHERE split = 'train'")
            for c in contexts:
                parts.append(f"SELECT '{ct}', '{lb}', '{c}', {c}, count(*), CAST(sum({y}) AS BIGINT) "
                             f"FROM {base} WHERE split = 'train' GROUP BY {c}")
    body = "\n  UNION ALL ".join(parts)
    return ("WITH " + video_base() + ",\n" + image_base()
            + f"\nSELECT *, n_pos / n_rows AS positive_rate FROM (\n  {body})")


EXPECTED_SQL["approx_modal_tag"] = "WITH " + catalog("video") + """,
counts AS (SELECT post_id, count(*) AS n_rows FROM posts
           WHERE """ + TRAIN + """ AND language = 'Hindi' AND compose_type = 'video' GROUP BY post_id)
SELECT c.post_id, c.tag_id, n.n_rows FROM cat_video c JOIN counts n ON c.post_id = n.post_id"""
EXPECTED_SQL["label_rates_by_context"] = label_rates_sql()


LANGUAGES = ("Hindi", "Tamil", "Telugu", "Kannada", "Punjabi", "Odia", "Bengali", "Marathi", "Malayalam", "Gujarati")


def for_languages(query: str) -> str:
    """A query stated for Hindi, over every language; its rows start with the language."""
    return "\nUNION ALL\n".join("SELECT * FROM (" + query.replace("'Hindi'", f"'{name}'") + ")" for name in LANGUAGES)


def funnel() -> str:
    played = f"(SELECT * FROM plays WHERE {TRAIN} AND CAST(post_id AS VARCHAR) IN (SELECT post_id FROM cat_video))"
    steps = {"catalogue": played, "clean": "(SELECT * FROM clean_train WHERE post_id IN (SELECT post_id FROM cat_video))",
             "duration": "out_train", "pairs": "train_rows", "posts": "r1", "users": "r2", "contexts": "filtered",
             "test_pairs": "(SELECT * FROM labelled WHERE split = 'test')", "test_known": "restricted"}
    return VIDEO_DATA + "\n" + " UNION ALL ".join(
        f"SELECT 'Hindi' AS language, {i} AS step, '{stage}' AS stage, count(*) AS n_rows, "
        f"count(DISTINCT user_id) AS n_users, count(DISTINCT post_id) AS n_posts FROM {rows} t"
        for i, (stage, rows) in enumerate(steps.items(), 1))


LOOKUPS = "WITH " + video_base() + ",\n" + labelled() + """,
placed AS (
  SELECT coalesce(u.city, 'nocity') AS city, coalesce(u.state, 'nostate') AS state,
         coalesce(u.country, 'nocountry') AS country, l.score
  FROM labelled l JOIN users u ON u.id = l.user_id WHERE l.split = 'train'),
cities AS (SELECT city, state, country, count(*) AS n_rows, sum(score) AS n_pos FROM placed GROUP BY ALL),
states AS (SELECT state, country, sum(n_rows) AS n_rows, sum(n_pos) AS n_pos FROM cities
           WHERE NOT (n_rows >= 10 AND n_pos >= 2) GROUP BY ALL)
SELECT 'Hindi' AS language, 'city' AS level, city, state, country, city || '_' || state AS location_bucket,
       CAST(n_rows AS BIGINT) AS n_rows, CAST(n_pos AS BIGINT) AS n_pos FROM cities WHERE n_rows >= 10 AND n_pos >= 2
UNION ALL
SELECT 'Hindi', 'state', NULL, state, country, CASE WHEN state = 'nostate' THEN 'nostate_' || country ELSE state END,
       CAST(n_rows AS BIGINT), CAST(n_pos AS BIGINT) FROM states WHERE n_rows >= 10 AND n_pos >= 2"""


def auc(keys: str, value: str, name: str) -> str:
    """Area under the ROC curve per group, from the mean ranks of the positives."""
    return f"""{name} AS (
  SELECT {keys}, count(*) AS n, CASE WHEN sum(score) BETWEEN 1 AND count(*) - 1 THEN
           (sum(r) FILTER (WHERE score = 1) - sum(score) * (sum(score) + 1) / 2.0) / (sum(score) * (count(*) - sum(score))) END AS auc
  FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {value})
                  + (count(*) OVER (PARTITION BY {keys}, {value}) - 1) / 2.0 AS r FROM compared)
  GROUP BY {keys})"""


def model_gain() -> str:
    of_label = {"video": {"like": "is_like", "share": "is_share", "fav": "is_fav", "vplay": "is_vp_succ2"},
                "image": {"like": "is_like", "share": "is_share", "fav": "is_fav", "lpo": "is_lpo"}}
    positives = " UNION ALL ".join(
        f"SELECT '{kind}_{name}' AS model, post_id, count_if({label}) AS p FROM {kind}_base WHERE split = 'train' GROUP BY post_id"
        for kind, names in of_label.items() for name, label in names.items())
    names = [f"{kind}_{name}" for kind, labels_of in of_label.items() for name in labels_of]
    pairs = [(n, "popularity") for n in names] + [(n, "no_context") for n in names if n.startswith("image")]
    # each base table brings its own common tables, so they are kept apart
    return f"""WITH video_base AS (SELECT * FROM (WITH {video_base()} SELECT * FROM video_base)),
image_base AS (SELECT * FROM (WITH {image_base()} SELECT * FROM image_base)),
positives AS ({positives}),
finite AS (SELECT DISTINCT * FROM trainer_scores WHERE isfinite(predicted_score)),
own AS (SELECT * FROM finite WHERE NOT ends_with(model, '_no_context')),
compared AS (
  SELECT model, 'popularity' AS baseline, user_id, score, predicted_score AS m, CAST(coalesce(p, 0) AS DOUBLE) AS b
  FROM own LEFT JOIN positives USING (model, post_id)
  UNION ALL
  SELECT o.model, 'no_context', o.user_id, o.score, o.predicted_score, t.predicted_score
  FROM own o JOIN finite t ON t.model = o.model || '_no_context' AND t.user_id = o.user_id AND t.post_id = o.post_id),
{auc("model, baseline", "m", "all_m")}, {auc("model, baseline", "b", "all_b")},
{auc("model, baseline, user_id", "m", "user_m")}, {auc("model, baseline, user_id", "b", "user_b")},
users_of AS (
  SELECT model, baseline, count(m.auc) AS n_users, avg(m.auc) AS mu, avg(b.auc) AS bu,
         count_if(m.auc > b.auc) AS better, count_if(m.auc < b.auc) AS worse
  FROM user_m m JOIN user_b b USING (model, baseline, user_id) GROUP BY model, baseline)
SELECT g.model, g.baseline, coalesce(all_m.n, 0) AS n_rows, all_m.auc AS model_auc, all_b.auc AS baseline_auc,
       coalesce(n_users, 0) AS n_users, mu AS model_user_auc, bu AS baseline_user_auc,
       coalesce(better, 0) AS n_better, coalesce(worse, 0) AS n_worse
FROM (VALUES {", ".join(map(str, pairs))}) g(model, baseline)
LEFT JOIN all_m USING (model, baseline) LEFT JOIN all_b USING (model, baseline) LEFT JOIN users_of USING (model, baseline)"""


EXPECTED_SQL |= {"dataset_funnel": for_languages(funnel()), "location_lookups": for_languages(LOOKUPS),
                 "model_gain_report": model_gain()}
