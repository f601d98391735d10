"""Assistant jobs: routing, grounding, budgets, candidates, prompts, model
calls, reply cleaning and product mentions over whole tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.functions.text import clean_reply, strip_think_blocks
from retailyard.operators import assistant as A
from retailyard.operators import changes as C
from retailyard.operators import open_chats as O
from retailyard.operators.inference import client_from_settings, generate, prompt_messages
from retailyard.operators.ranking import next_ids
from retailyard.operators.recommend import affordable
from retailyard.plans import SNAPSHOT_AS_OF
from retailyard.plans.changes import _Run
from retailyard.sources.changes import requests
from retailyard.sources.replies import completed_replies
from retailyard.sources.replies import reply_tokens as parse_reply_tokens
from retailyard.sources.tables import Tables
from retailyard.workspace import ensure_checkpoint_dir


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of every user turn."""
    return A.route_topics(Tables(spark, data_dir).assistant_messages)


_TOPIC_CASES = """
    CASE WHEN regexp_matches(lower(content), 'task|in.?progress|todo|due|assign') THEN 'tasks' END,
    CASE WHEN regexp_matches(lower(content), 'order|ship|deliver') THEN 'orders' END,
    CASE WHEN regexp_matches(lower(content), 'inventor|stock|warehouse') THEN 'inventory' END,
    CASE WHEN regexp_matches(lower(content), 'customer|client|buyer') THEN 'customers' END,
    CASE WHEN regexp_matches(lower(content), 'return|refund|complaint') THEN 'returns' END,
    CASE WHEN regexp_matches(lower(content), 'product|catalog|item|sku|category') THEN 'products' END,
    CASE WHEN regexp_matches(lower(content), 'report|revenue|sales|analytics|performance|summary|total')
         THEN 'summary' END"""

ROUTE_TOPICS_SQL = f"""
SELECT id, list_filter([{_TOPIC_CASES}], lambda x: x IS NOT NULL) AS topics
FROM assistant_messages WHERE role = 'user'
"""


def _chats(t: Tables, channel: str | None = None) -> DataFrame:
    chats = requests(t.change_requests, "chat")
    return chats if channel is None else chats.filter(F.col("channel") == channel)


def _parsed_chats(t: Tables, channel: str | None = None) -> DataFrame:
    """``_chats``, parsed once for plans that read them several times."""
    ensure_checkpoint_dir(t.spark)
    return _chats(t, channel).checkpoint()


def extract_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget of every shop chat request."""
    return A.extract_budget(_chats(Tables(spark, data_dir), "shop"))


_SHOP_CHATS_SQL = """
  SELECT DISTINCT seq, body FROM change_requests
  WHERE kind = 'chat' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.channel') = 'shop'
"""

EXTRACT_BUDGET_SQL = f"""
WITH c AS ({_SHOP_CHATS_SQL}),
p AS (SELECT CAST(json_extract(body, '$.request_id') AS BIGINT) AS request_id,
             CAST(json_extract(body, '$.budget') AS DECIMAL(12,2)) AS explicit,
             regexp_extract(json_extract_string(body, '$.message'), '\\$?(\\d+(?:,\\d+)?(?:\\.\\d{{1,2}})?)', 1) AS raw
      FROM c)
SELECT request_id,
       COALESCE(CASE WHEN explicit <> 0 THEN explicit END,
                CASE WHEN raw <> '' AND TRY_CAST(replace(raw, ',', '') AS DECIMAL(12,2)) <> 0
                     THEN TRY_CAST(replace(raw, ',', '') AS DECIMAL(12,2)) END) AS budget
FROM p
"""


def budget_candidates(spark: SparkSession, data_dir: str, max_rows: int = 200) -> DataFrame:
    """In-stock products within 1.15 × budget per shop request, cheapest first."""
    t = Tables(spark, data_dir)
    budgets = A.extract_budget(_chats(t, "shop"))
    return A.budget_candidates(budgets, t.products, t.inventory, max_rows).select(
        "request_id", "rank", "product_id", "price"
    )


BUDGET_CANDIDATES_SQL = f"""
WITH b AS ({EXTRACT_BUDGET_SQL}),
s AS (SELECT p.id, p.price FROM products p JOIN inventory i ON i.product_id = p.id
      GROUP BY p.id, p.price HAVING SUM(i.quantity) > 0),
r AS (SELECT b.request_id, s.id AS product_id, s.price,
             row_number() OVER (PARTITION BY b.request_id ORDER BY s.price, s.id) AS rank
      FROM b JOIN s ON b.budget IS NULL OR s.price <= b.budget * 1.15)
SELECT request_id, CAST(rank AS INTEGER) AS rank, product_id, price FROM r WHERE rank <= 200
"""


def _catalog(t: Tables, chats: DataFrame, max_rows: int) -> tuple[DataFrame, DataFrame]:
    """Products to recommend from for each shop request, and the same as text."""
    budgets = A.extract_budget(chats)
    candidates = A.advice_candidates(chats, budgets, t.products, t.inventory, max_rows=max_rows)
    return candidates, A.catalog_context(budgets, candidates, affordable(budgets, t.products, t.inventory))


def catalog_context(spark: SparkSession, data_dir: str, max_rows: int = 200) -> DataFrame:
    """For each shop request, the products that fit its message and budget as text."""
    t = Tables(spark, data_dir)
    return _catalog(t, _parsed_chats(t, "shop"), max_rows)[1]


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of each conversation, oldest first."""
    return A.conversation_history(Tables(spark, data_dir).assistant_messages)


def conversation_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A title per conversation from its opening turn."""
    return A.conversation_titles(Tables(spark, data_dir).assistant_messages)


CONVERSATION_TITLES_SQL = """
SELECT conversation_id,
       CASE WHEN length(o) > 60 THEN substring(o, 1, 60) || '...' ELSE o END AS title
FROM (SELECT conversation_id, first(content ORDER BY created_at NULLS LAST, id) AS o
      FROM assistant_messages GROUP BY 1)
"""


def clean_replies(spark: SparkSession, data_dir: str, mode: str = "full") -> DataFrame:
    """Every assistant turn cleaned of think blocks (and in full mode, reasoning lines)."""
    m = Tables(spark, data_dir).assistant_messages
    return m.filter(F.col("role") == "assistant").select("id", clean_reply(F.col("content"), mode).alias("cleaned"))


_WS = r"[\s\p{Z}\x{FEFF}]"
CLEAN_REPLIES_SQL = f"""
WITH a AS (
  SELECT id, regexp_replace(regexp_replace(content, '(?is)<think>.*?</think>', '', 'g'),
                            '^{_WS}+|{_WS}+$', '', 'g') AS c1
  FROM assistant_messages WHERE role = 'assistant'),
b AS (
  SELECT id, regexp_replace(
           regexp_replace(c1, '(?im)^(?:let me|i need to|i should|i''ll|i will|okay,?\\s*(?:so|let)|alright|thinking|first,?\\s*i)[^\\n]*', '', 'g'),
           '^{_WS}+|{_WS}+$', '', 'g') AS c2
  FROM a)
SELECT id, regexp_replace(regexp_replace(c2, '\\n{{3,}}', chr(10) || chr(10), 'g'), '^{_WS}+|{_WS}+$', '', 'g') AS cleaned
FROM b
"""


def product_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products named in shop assistant replies, by tag or by name."""
    t = Tables(spark, data_dir)
    replies = t.assistant_messages.filter((F.col("role") == "assistant") & (F.col("channel") == "shop"))
    return A.product_mentions(replies.select("id", "content"), t.products)


PRODUCT_MENTIONS_SQL = """
WITH m AS (SELECT id, content FROM assistant_messages WHERE role = 'assistant' AND channel = 'shop'),
hits AS (
  SELECT m.id, p.id AS product_id, p.price,
         list_contains(regexp_extract_all(m.content, '\\[ID:(\\d+)\\]', 1), CAST(p.id AS VARCHAR)) AS by_tag,
         contains(lower(m.content), lower(p.name)) AS by_name
  FROM m, products p)
SELECT id, product_id, by_tag, price,
       CAST(row_number() OVER (PARTITION BY id ORDER BY price, product_id) AS INTEGER) AS rank
FROM hits WHERE by_tag OR by_name
"""


def advice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each product recommended in a finished shopping reply exists, is in stock and fits the budget."""
    t = Tables(spark, data_dir)
    replies = completed_replies(t.reply_log).select("request_id", strip_think_blocks(F.col("raw")).alias("content"))
    return A.advice_audit(replies, A.extract_budget(_chats(t, "shop")), t.products, t.inventory)


def reply_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token text and done flag of every distinct reply log line."""
    return parse_reply_tokens(Tables(spark, data_dir).reply_log)


REPLY_TOKENS_SQL = """
WITH l AS (SELECT DISTINCT request_id, seq, line FROM reply_log),
p AS (SELECT request_id, seq, CASE WHEN json_valid(line) THEN line END AS j FROM l),
o AS (SELECT request_id, seq, j, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM p)
SELECT request_id, seq,
       CASE WHEN json_type(obj, '$.message.content') = 'VARCHAR'
            THEN json_extract_string(obj, '$.message.content') END AS token,
       COALESCE(json_type(obj, '$.done') = 'BOOLEAN' AND CAST(json_extract(obj, '$.done') AS BOOLEAN), false) AS done,
       j IS NOT NULL AS parsed
FROM o
"""


def context_blocks(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, max_rows: int = 200) -> DataFrame:
    """The seven topic blocks of store data that ground staff questions."""
    return A.context_blocks(Tables(spark, data_dir), as_of, max_rows)


def ground_messages(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, max_rows: int = 200) -> DataFrame:
    """Staff user turns with the blocks of their routed topics."""
    t = Tables(spark, data_dir)
    turns = t.assistant_messages.filter((F.col("role") == "user") & (F.col("channel") == "staff"))
    return A.ground_messages(turns.select("id", "content"), A.context_blocks(t, as_of, max_rows))


def chat_requests(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, max_rows: int = 200) -> DataFrame:
    """Model requests for every chat: system turn with grounding, history, new turn."""
    t = Tables(spark, data_dir)
    return _chat_requests(t, _parsed_chats(t), as_of, max_rows)


def _contexts(t: Tables, chats: DataFrame, as_of, max_rows: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Staff chats and the store data for them, shop chats and the products for them."""
    staff = chats.filter(F.col("channel") == "staff")
    grounding = A.ground_messages(
        staff.select(F.col("request_id").alias("id"), F.col("message").alias("content")),
        A.context_blocks(t, as_of, max_rows),
    ).select(F.col("id").alias("request_id"), F.col("grounding").alias("context"))
    shop = chats.filter(F.col("channel") == "shop")
    return staff, grounding, shop, _catalog(t, shop, max_rows)[1]


def _chat_requests(t: Tables, chats: DataFrame, as_of, max_rows: int) -> DataFrame:
    history = A.owned_history(t.assistant_messages)
    staff, grounding, shop, catalog = _contexts(t, chats, as_of, max_rows)
    return A.chat_requests(staff, history, grounding, A.STAFF_INSTRUCTIONS).unionByName(
        A.chat_requests(shop, history, catalog, A.SHOPPER_INSTRUCTIONS)
    )


def copy_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompts for product copy, support replies and campaign emails."""
    return A.copy_prompts(requests(Tables(spark, data_dir).change_requests, "copy_request"))


def generate_replies(
    spark: SparkSession, data_dir: str, client_factory: Callable | None = None, as_of: str = SNAPSHOT_AS_OF
) -> DataFrame:
    """One model reply per chat request and per copy request, saved once.

    Returns source ('chat' or 'copy'), request_id (the chat's request id or
    the copy request's seq), reply, error.
    """
    t, run = Tables(spark, data_dir), _Run(spark, "generate_replies")
    factory = client_factory or client_from_settings(spark)
    chats = _chat_requests(t, _parsed_chats(t), as_of, 200).select(
        F.lit("chat").alias("source"), "request_id", "messages"
    )
    copies = A.copy_prompts(requests(t.change_requests, "copy_request")).select(
        F.lit("copy").alias("source"), F.col("seq").alias("request_id"), prompt_messages().alias("messages")
    )
    return run.result(generate(chats.unionByName(copies), factory, keys=("source", "request_id")), "replies")


def _store_replies(run: _Run, t: Tables, replies: DataFrame, decisions: DataFrame, turns: DataFrame) -> None:
    """Write the assistant turns of successful replies, after the user turns."""
    conv = turns.select(F.col("_seq").alias("seq"), "conversation_id", "channel", "user_id", "customer_id",
                        F.col("created_at").alias("_at"))
    rows = (
        replies.filter(F.col("error").isNull())
        .join(decisions.select("request_id", "seq"), "request_id")
        .join(conv, "seq")
    )
    # The reply takes the odd id right after its user turn's even one.
    stored = next_ids(rows, F.col("seq") * 2 + 1, t.assistant_messages)
    run.write(
        stored.select("id", "conversation_id", "channel", "user_id", "customer_id", F.lit("assistant").alias("role"),
                      F.col("cleaned").alias("content"), F.col("_at").alias("created_at")),
        "new_assistant_turns",
    )


def _accepted_turns(run: _Run, t: Tables, chats: DataFrame) -> tuple[DataFrame, DataFrame]:
    decisions = run.result(C.append_messages(chats, t.assistant_messages), "decisions")
    turns = C.new_turns(decisions, t.assistant_messages).withColumnRenamed("seq", "_seq")
    turns = run.spark.read.parquet(run.write(turns, "new_user_turns"))
    return decisions, turns


def staff_chat_job(
    spark: SparkSession, data_dir: str, client_factory: Callable | None = None, as_of: str = SNAPSHOT_AS_OF,
    max_rows: int = 200,
) -> DataFrame:
    """Staff chat: store the turn, route and ground it, ask the model, clean and store the reply.

    Returns request_id, conversation_id, outcome, topics, reply (cleaned), error.
    """
    t, run = Tables(spark, data_dir), _Run(spark, "staff_chat_job")
    factory = client_factory or client_from_settings(spark)
    chats = _parsed_chats(t, "staff")
    decisions, turns = _accepted_turns(run, t, chats)
    accepted = chats.join(decisions.filter(F.col("outcome") != "not_owner").select("seq"), "seq")
    reqs = _chat_requests(t, accepted, as_of, max_rows)
    raw = run.result(generate(reqs, factory), "raw_replies")
    replies = raw.withColumn("cleaned", clean_reply(F.col("reply"), "full"))
    _store_replies(run, t, replies, decisions, turns)
    topics = A.route_topics(accepted.select(F.col("request_id").alias("id"), F.lit("user").alias("role"),
                                            F.col("message").alias("content")))
    return (
        decisions.select("request_id", "outcome", "seq")
        .join(turns.select(F.col("_seq").alias("seq"), "conversation_id"), "seq", "left")
        .join(topics.withColumnRenamed("id", "request_id"), "request_id", "left")
        .join(replies.select("request_id", F.col("cleaned").alias("reply"), "error"), "request_id", "left")
        .select("request_id", "conversation_id", "outcome", "topics", "reply", "error")
    )


def shopper_advice_job(
    spark: SparkSession, data_dir: str, client_factory: Callable | None = None, max_rows: int = 200
) -> DataFrame:
    """Shopper advice: budget, candidates, prompt, model call, stored reply and its mentions.

    Returns request_id, conversation_id, outcome, budget, candidates, reply,
    mentioned (product ids among the request's candidates, cheapest first), error.
    """
    t, run = Tables(spark, data_dir), _Run(spark, "shopper_advice_job")
    factory = client_factory or client_from_settings(spark)
    chats = _parsed_chats(t, "shop")
    decisions, turns = _accepted_turns(run, t, chats)
    accepted = chats.join(decisions.filter(F.col("outcome") != "not_owner").select("seq"), "seq")
    budgets = A.extract_budget(accepted)
    cands = run.result(_catalog(t, accepted, max_rows)[0], "candidates")
    catalog = A.catalog_context(budgets, cands, affordable(budgets, t.products, t.inventory))
    history = A.owned_history(t.assistant_messages)
    reqs = A.chat_requests(accepted, history, catalog, A.SHOPPER_INSTRUCTIONS)
    raw = run.result(generate(reqs, factory), "raw_replies")
    replies = raw.withColumn("cleaned", clean_reply(F.col("reply"), "blocks"))
    _store_replies(run, t, replies, decisions, turns)
    # Mentions are looked up among each request's own candidates only.
    cand_products = cands.select("request_id", F.col("product_id").alias("id"), "name", "price")
    found = A.product_mentions(
        replies.filter(F.col("cleaned").isNotNull()).select(F.col("request_id").alias("id"), F.col("cleaned").alias("content")),
        cand_products.select("id", "name", "price").distinct(),
    ).withColumnRenamed("id", "request_id")
    found = found.join(cands.select("request_id", "product_id"), ["request_id", "product_id"], "left_semi")
    mentioned = found.groupBy("request_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("price", "product_id"))), lambda s: s["product_id"]).alias("mentioned")
    )
    counts = cands.groupBy("request_id").agg(F.count(F.lit(1)).alias("candidates"))
    run.write(found, "mentions")
    return (
        decisions.select("request_id", "outcome", "seq")
        .join(turns.select(F.col("_seq").alias("seq"), "conversation_id"), "seq", "left")
        .join(budgets, "request_id", "left")
        .join(counts, "request_id", "left")
        .join(replies.select("request_id", F.col("cleaned").alias("reply"), "error"), "request_id", "left")
        .join(mentioned, "request_id", "left")
        .select("request_id", "conversation_id", "outcome", "budget",
                F.coalesce("candidates", F.lit(0)).alias("candidates"), "reply",
                F.coalesce("mentioned", F.array().cast("array<bigint>")).alias("mentioned"), "error")
    )


def answer_open_chats(
    spark: SparkSession, data_dir: str, client_factory: Callable | None = None, as_of: str = SNAPSHOT_AS_OF,
    max_rows: int = 200, answers_dir: str | None = None, at_once: int = 50,
) -> DataFrame:
    """Ask the model again for every chat without a finished answer, and store the answers.

    Returns seq, request_id, reason ('none' or 'broken'), turns_before, reply (NULL if the
    call failed). Answers are saved after every ``at_once`` chats of a conversation. A run that
    is given the ``answers_dir`` of a stopped one goes on from there and asks nothing twice.
    """
    t, run = Tables(spark, data_dir), _Run(spark, "answer_open_chats")
    factory = client_factory or client_from_settings(spark)
    saved = answers_dir or f"{run.dir}/answers"
    threads = run.result(O.chat_threads(run.requests(t, "chat"), t.chat_followups, t.assistant_messages), "threads")
    state = run.result(O.with_state(threads, t.reply_log, completed_replies(t.reply_log)), "chats")
    unanswered = state.filter("reason IS NOT NULL")
    staff, grounding, shop, catalog = _contexts(t, unanswered, as_of, max_rows)
    # Written one after the other, as each has a large plan.
    for_staff, for_shoppers = (
        run.result(asked.join(context, "request_id", "left").select("seq", A.system_text(text).alias("system")), name)
        for asked, context, text, name in (
            (staff, grounding, A.STAFF_INSTRUCTIONS, "staff_instructions"),
            (shop, catalog, A.SHOPPER_INSTRUCTIONS, "shopper_instructions"),
        )
    )
    chats = state.join(for_staff.unionByName(for_shoppers), "seq", "left")
    # An empty part makes the folder readable before the first answer.
    spark.createDataFrame([], O.ANSWERS).write.mode("append").parquet(saved)
    while True:
        answers = spark.read.schema(O.ANSWERS).parquet(saved)
        if unanswered.join(answers, "seq", "left_anti").isEmpty():
            break
        O.answer_next(chats, answers, t.assistant_messages, factory, at_once).write.mode("append").parquet(saved)
    run.write(O.answered_turns(state, answers, t.assistant_messages), "new_turns")
    run.write(answers.filter("error IS NOT NULL").select("seq", "error"), "failed_calls")
    return unanswered.join(answers, "seq").select("seq", "request_id", "reason", "turns_before", "reply")
