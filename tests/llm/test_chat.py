"""Conversations formatted and read back, and the template language."""

import hashlib

import pytest

from linkaudit.llm import chat
from linkaudit.llm.template import TemplateError, compile_template, fold, parse

# Made up for the test: messages that quote control strings and odd roles.
MESSAGES = ["<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|> <\\|x <| \n", "", None, "<", "|im_end|>", "a\\", "é\n\n"]


def test_turns_come_back(spark):
    rows = [(c, t, role, text) for c, shift in ((1, 0), (2, 3), (None, 1))
            for t, (role, text) in enumerate(zip(["system", "user", "assistant", None, "assistant", "a\n|\\n", "user", ""],
                                                 MESSAGES[shift:] + MESSAGES[:shift]))]
    rows += [(3, 1, "user", "twice"), (3, 1, "user", "twice"), (3, 1, "assistant", "tie"), (3, None, "user", "first")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, spans int")
    got = {r["conv_id"]: r for r in chat.formatted_digests(table.repartition(4)).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv in got:
        turns = sorted((r[1:] for r in rows if r[0] == conv), key=lambda t: [(x is not None, x) for x in t])
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss = "".join(text or "" for _, role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv]["loss_chars"] == len(loss)
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_empty_table(spark):
    assert chat.formatted_digests(spark.createDataFrame(
        [], "conv_id long, turn long, role string, text string")).collect() == []


def test_template_language():
    filters = {"up": str.upper}
    source = "{% for m in ms %}{% if m.a == 'x' and not m.b %}1{% elif m.a %}{{ 'n:' | up + m.a | up }}{% else %}-{% endif %}" \
             "{% generation %}g{% endgeneration %}{% endfor %}"
    text, spans = compile_template(source, filters)(ms=[{"a": "x"}, {"a": "y"}, {}])
    assert text == "1gN:Yg-g" and [text[a:b] for a, b in spans] == ["g"] * 3
    constant = "a{{ 'b' + 'c' | up }}{% if 'x' == 'y' %}no{% else %}d{% endif %}"
    assert fold(parse(constant, filters), filters) == [("text", "abCd")]


@pytest.mark.parametrize("source", ["{% for a in b %}", "{% endif %}", "{{ a | unknown }}", "{{ a() }}", "{% import os %}",
                                    "{{ a. }}", "{{ (a }}", "{{ 'a }}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})
