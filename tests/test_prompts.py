"""What prompts tell the model about the store, on a small made-up shop."""

from __future__ import annotations

from decimal import Decimal

from retailyard.plans import assistant
from tests.shop import START, write_shop


def _shop(spark, folder, chats=()):
    price = lambda p: Decimal(p).quantize(Decimal("0.01"))
    return write_shop(
        spark, folder, [("chat", {"request_id": i, "channel": channel, "owner_id": 1, "message": text, "budget": budget})
                        for i, (channel, text, budget) in enumerate(chats, 1)],
        staff=[(1, "Sam", "sam@shop.example", "admin", START)], shoppers=[(1, "Ann", "ann@shop.example", None, None, START)],
        products=[(i, f"Pencil {i}", f"S{i}", None, price(i), "Books", START) for i in range(1, 31)]
        + [(31, "Oak desk", "D", "A solid desk " + "of oak " * 30, price(80), "Furniture", START)],
        inventory=[(i, i, 4, 1, START) for i in range(1, 32)],
        shop_orders=[(i, f"ORD-{i}", 1, "pending" if i % 2 else "delivered", price(10), None, None, START, START) for i in range(1, 8)],
        assistant_messages=[(1, 1, "staff", 1, None, "user", "Which orders and products are there?", START)],
    )


def test_blocks_sum_up_all_rows_and_say_what_they_list(spark, tmp_path):
    blocks = {r.topic: r for r in assistant.context_blocks(spark, _shop(spark, str(tmp_path)), max_rows=3).collect()}
    assert set(blocks) == {"orders", "inventory", "customers", "products", "summary"}
    lines = blocks["orders"].text.split("\n")
    assert lines[:2] == ["Orders, newest first (7): delivered 3 $30.00, pending 4 $40.00", "First 3 of 7:"]
    assert len(lines) == 5 and lines[2].startswith("ORD-7")
    assert blocks["products"].text.startswith("Products (31): Books 30, Furniture 1\nFirst 3 of 31:\n")
    grounded = assistant.ground_messages(spark, str(tmp_path), max_rows=3).collect()
    assert [r.grounding for r in grounded] == ["\n\n".join(blocks[t].text for t in ("orders", "products"))]


def test_products_that_fit_the_message_come_before_cheap_ones(spark, tmp_path):
    chats = [("shop", "I need a DESK of oak", None), ("shop", "a desk", 10), ("shop", "anything", 0.5), ("staff", "desk", None)]
    texts = {r.request_id: r.context.split("\n") for r in assistant.catalog_context(spark, _shop(spark, str(tmp_path), chats), max_rows=5).collect()}
    assert texts[1][0] == "Products in stock, first 5 of 31, best matches first:"
    assert texts[1][1].startswith("[ID:31] Oak desk (Furniture) for $80.00: A solid desk of oak") and len(texts[1][1]) < 150
    assert [line.split(" for ")[0] for line in texts[1][2:4]] == ["[ID:1] Pencil 1 (Books)", "[ID:2] Pencil 2 (Books)"]
    assert texts[2][0] == "Products in stock for a budget of $10.00, first 5 of 11, best matches first:"
    assert texts[3] == ["No product in stock fits this request."] and set(texts) == {1, 2, 3}
    prompts = {r.request_id: r.messages for r in assistant.chat_requests(spark, str(tmp_path), max_rows=5).collect()}
    assert prompts[1][0].content.endswith("\n".join(texts[1])) and prompts[1][-1].content == "I need a DESK of oak"


def test_copy_prompts_name_what_was_asked_for(spark, tmp_path):
    folder = write_shop(spark, str(tmp_path), [
        ("copy_request", {"type": "description", "name": "Oak desk", "category": "Furniture", "price": 80, "keywords": "solid"}),
        ("copy_request", {"type": "support", "customer_name": "Ann", "customer_message": "Where is it?"}),
        ("copy_request", {"type": "campaign", "campaign_type": "sale", "subject": "Desks", "details": "ten percent off"}),
        ("copy_request", {"type": "poem", "name": "x"}),
    ])
    prompts = {r.seq: r.prompt for r in assistant.copy_prompts(spark, folder).collect()}
    assert set(prompts) == {1, 2, 3}
    assert all(word in prompts[1] for word in ("Oak desk", "Furniture", "$80.00", "solid"))
    assert "Where is it?" in prompts[2] and "Order details" not in prompts[2]
    assert all(word in prompts[3] for word in ("sale", "Desks", "ten percent off"))
