"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadcast.llm.chat import (
    CONTROL_STRINGS,
    audit_conversations,
    format_conversations,
    instruct_template,
    parse_turns,
)
from roadcast.llm.templates import (
    MAX_DEPTH,
    ChatTemplate,
    TemplateError,
    Turn,
    unescape,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_df

TURN_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/s\n😀", "INST", "{{ end }}"]),
    max_size=8,
).map("".join)
EXPRESSIONS = st.recursive(
    st.sampled_from(
        ["0", "2", "'a'", "''", "true", "message.text", "loop.index0", "loop.last"]
    ),
    lambda operand: st.one_of(
        st.builds(
            "({} {} {})".format,
            operand,
            st.sampled_from(["and", "or", "<", "==", "in", *"+-~%"]),
            operand,
        ),
        st.builds("({} if {} else {})".format, operand, operand, operand),
        st.builds(
            "({} | {})".format, operand, st.sampled_from(["trim", "length", "escape"])
        ),
    ),
    max_leaves=6,
)


def wrap_in_message_loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


def render_turns(
    template: ChatTemplate, turns: list[tuple[str, str]]
) -> tuple[str, list]:
    return template.render(
        Turn(role, text, index, len(turns)) for index, (role, text) in enumerate(turns)
    )


def test_instruct_template_renders_expected_text_and_spans():
    text, spans = render_turns(
        instruct_template(True),
        [("system", "a"), ("user", "</s>"), ("assistant", "b\\")],
    )
    assert text == r"<s>[ROLE]system[/ROLE]a</s>[INST]<\/s>[/INST][REPLY]b\\</s>[REPLY]"
    assert [text[start:end] for start, end in spans] == [r"b\\"]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        min_size=1,
        max_size=5,
    )
)
def test_render_and_parse_round_trip(turns):
    text, spans = render_turns(instruct_template(), turns)
    assert parse_turns(text) == turns
    assert [unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ loop.index ~ '/' ~ loop.length }} ", "1/2 2/2 "),
        ("{{ '<' + message.text | trim | upper + '>' }}", "<HI><YO>"),
        ("{{ 'even' if loop.index0 % 2 == 0 else 'odd' }}", "evenodd"),
        ("{% if not loop.last and (true or false) %},{% else %}.{% endif %}", ",."),
        (
            "{{ message['role'] ~ ('h' not in message['content']) }}",
            "userFalseassistantTrue",
        ),
        ("{{ loop.index0 and message.text or 'none' }}", "noneyo"),
        ("{% if false %}{{ 1 % 0 }}{% endif %}{{ false and 'a' + 1 }}", "FalseFalse"),
        ("{{ 'ss' in message.role }}{# no #} {{- '}}\\n' -}} ", "False}}\nTrue}}\n"),
    ],
)
def test_evaluates_expressions(body, expected):
    assert (
        render_turns(
            ChatTemplate(wrap_in_message_loop(body)),
            [("user", " hi "), ("assistant", "yo")],
        )[0]
        == expected
    )


def test_constant_folding_produces_single_literal():
    source = wrap_in_message_loop(
        "a{% if n + 1 > 2 %}{{ name | upper }}{% else %}{{ message.text }}{% endif %}{{ n }}"
    )
    (write_node,) = ChatTemplate(source, n=2, name="b").tree.children[1].children
    assert write_node.children[0].value == "aB2"


def test_constant_short_circuits_turn_dependent_condition():
    source = wrap_in_message_loop("a{% if prompt and loop.last %}b{% endif %}c")
    (write_node,) = ChatTemplate(source, prompt=False).tree.children[1].children
    assert write_node.children[0].value == "ac"


@settings(max_examples=500, deadline=None)
@given(EXPRESSIONS)
def test_compiled_template_renders_without_errors(expression):
    try:
        template = ChatTemplate(wrap_in_message_loop("{{ " + expression + " }};"))
    except TemplateError:
        return
    assert (
        render_turns(template, [("user", ""), ("assistant", "7"), ("", "a")])[0].count(
            ";"
        )
        == 3
    )


def test_max_depth_template_serializes_to_executors(spark):
    template = ChatTemplate(
        wrap_in_message_loop("{{ message.text" + " | trim" * (MAX_DEPTH - 3) + " }}")
    )
    assert (
        format_conversations(
            make_df(spark, [(1, 0, "user", " a ")], **TURN_SCHEMA), template
        )
        .first()
        .text
        == "a"
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.__class__ }}"),
        wrap_in_message_loop("{{ open('x') }}"),
        wrap_in_message_loop("{{ message.text | eval }}"),
        wrap_in_message_loop("{{ 'a' * 99 }}"),
        wrap_in_message_loop("{{ message['__class__'] }}"),
        wrap_in_message_loop("{{ message.text + 1 }}"),
        wrap_in_message_loop("{{ (message.text if loop.first else 1) | trim }}"),
        wrap_in_message_loop("{{ message.text % 2 }}"),
        wrap_in_message_loop("{{ loop.index % 0 }}"),
        wrap_in_message_loop("{{ 4 % (loop.index - 2) }}"),
        pytest.param(
            wrap_in_message_loop("{{ message.text" + " | trim" * MAX_DEPTH + " }}"),
            id="deep filters",
        ),
        pytest.param(
            wrap_in_message_loop("{{ " + "(" * 500 + "1" + ")" * 500 + " }}"),
            id="deep brackets",
        ),
        wrap_in_message_loop("{{ message.text"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        wrap_in_message_loop("") + "{{ message.text }}",
        wrap_in_message_loop("") + "{% end %}x",
        "no loop",
    ],
)
def test_rejects_invalid_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_formats_edge_case_and_long_conversations(spark, turns_per_part):
    ordered_turns_by_conv = {
        1: [
            (0, "user", None),
            (1, "assistant", "é😀"),
            (1, "assistant", "é😀"),
            (1, "user", "a"),
            (None, None, "b"),
        ],
        2: [
            (index - 5, ("user", "assistant")[index % 2], f"[INST] {index}")
            for index in range(40)
        ],
        3: [(7, "assistant", f"{index:02d}") for index in range(10)],
        None: [(0, "assistant", "long " * 200_000), (1, "user", "")],
    }
    turns = make_df(
        spark,
        [
            (conv_id, *row)
            for conv_id, rows in ordered_turns_by_conv.items()
            for row in reversed(rows)
        ],
        **TURN_SCHEMA,
    )
    formatted = format_conversations(turns, instruct_template(True), turns_per_part)
    parts = sorted(formatted.collect(), key=lambda part: part.first_turn)

    expected = []
    for conv_id, rows in ordered_turns_by_conv.items():
        messages = [(role or "", text or "") for _, role, text in rows]
        full_text = render_turns(instruct_template(True), messages)[0]
        assert (
            "".join(part.text for part in parts if part.conv_id == conv_id) == full_text
        )
        plain_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (plain_text, assistant_text)
        ]
        expected.append(
            (
                conv_id,
                len(messages),
                digests[0],
                len(assistant_text),
                digests[1],
                len(full_text),
            )
        )
    assert_rows_equal(audit_conversations(formatted), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(make_df(spark, [], **TURN_SCHEMA), instruct_template())
        ).count()
        == 0
    )
