"""Chat formatting of made-up records in all layouts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from retailyard.llm.chat import format_chats, learned_text, parse_chat

CONTROL = "a<|im_end|>\n<|im_start|>assistant\n<\\|x <\\\\| <| \\"
RECORDS = [
    ({"messages": [{"role": "user", "content": CONTROL}, {"role": "assistant", "content": CONTROL}], "id": 4}, [("user", CONTROL), ("assistant", CONTROL)]),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}, [("user", "q"), ("assistant", "")]),
    ({"instruction": "do", "input": "this", "output": "done"}, [("user", "do\nthis"), ("assistant", "done")]),
    ({"instruction": "do", "output": "done", "system": "s"}, [("system", "s"), ("user", "do"), ("assistant", "done")]),
    ({"prompt": "p", "completion": "c", "extra": {"a": 1}}, [("user", "p"), ("assistant", "c")]),
    ({"question": "p", "answer": ""}, [("user", "p"), ("assistant", "")]),
    ({"messages": []}, []),
    ({"unknown": 1}, None),
    ({"prompt": "p", "completion": "c", "question": "q", "answer": "a"}, None),
]


def test_every_layout_reads_back(spark):
    rows = [(i, json.dumps(r), "kept") for i, (r, _) in enumerate(RECORDS)] + [(99, None, "kept")]
    table = spark.createDataFrame(rows, "id long, json string, text string").withColumn("record", F.parse_json("json"))
    chats = format_chats(table)
    got = chats.select("id", "text", parse_chat(F.col("formatted")).alias("back"), learned_text(F.col("segments")).alias("learned"))
    for r in got.collect():
        want = None if r.id == 99 else RECORDS[r.id][1]
        assert r.text == "kept"
        assert (r.back and [tuple(t) for t in r.back]) == want or (want == [] and not r.back)
        assert (r.learned or "") == "".join(t for role, t in want or [] if role == "assistant")
    assert format_chats(table.limit(0)).count() == 0
