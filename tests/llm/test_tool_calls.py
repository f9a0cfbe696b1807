import json

from vitrina.llm import tool_calls

SCHEMA = json.dumps({"type": "object", "required": ["city"], "additionalProperties": False,
                     "properties": {"city": {"type": "string"}, "days": {"type": "integer", "minimum": 1}}})
COLUMNS = "conv_id long, position long, kind string, text string, call_id string, name string, arguments string, at int"


def use(call_id):
    return json.dumps({"city": {"$result": call_id}})


# Conversations made up for these tests.
ROWS = [
    (1, 0, "user", "Wie ist das Wetter?", None, None, None, 9),
    # The forecast uses the place that is only looked up after it.
    (1, 1, "call", None, "forecast", "weather", use("place"), 9),
    (1, 2, "result", "sunny", "forecast", None, None, 9),
    (1, 3, "call", None, "place", "weather", '{"days": 2, "city": "Málaga"}', 9),
    (1, 4, "result", "here", "place", None, None, 9),
    (1, 5, "assistant", "Sonnig.", None, None, None, 9),
    (2, 0, "result", "?", "nobody", None, None, 9), (2, 1, "call", None, "a", "weather", use("b"), 9),
    (2, 2, "call", None, "b", "weather", use("a"), 9), (2, 3, "call", None, "c", "weather", '{"days": 0, "x": 1}', 9),
    (2, 4, "call", None, "c", "weather", '{"city": "Rome"}', 9), (2, 5, "call", None, "d", "none", "{", 9),
    (2, 6, "call", None, None, "weather", None, 9), (2, 7, "call", None, "e", "weather", '{"city": "Rome"}', 9),
    (None, 0, "user", "lost", None, None, None, 9), (3, 0, "user", None, None, None, None, 9),
]


def test_links_orders_and_checks(spark):
    tools = spark.createDataFrame([("weather", SCHEMA)], "name string, schema string")
    rows = tool_calls.link_tool_calls(spark.createDataFrame(ROWS, COLUMNS), tools).collect()
    one = [r for r in sorted(rows, key=lambda r: r.place) if r.conv_id == 1]
    assert [r.position for r in one] == [0, 3, 4, 1, 2, 5] and [r.place for r in one] == [1, 2, 3, 4, 5, 6]
    assert all(r.problem is None for r in one)
    assert one[1].json == ('{"role":"assistant","tool_call":{"arguments":{"city":"Málaga","days":2},'
                           '"id":"place","name":"weather"}}')
    found = {r.position: r.problem for r in rows if r.conv_id == 2}
    assert found == {0: "result without a call", 1: "calls wait for each other", 2: "calls wait for each other",
                     3: "$.city is missing; $.x is unknown; $.days is out of range", 4: "repeated call id",
                     5: "arguments are not JSON", 6: "call without an id", 7: "call without a result"}
    assert len([r for r in rows if r.conv_id == 3]) == 1 and len(rows) == len(ROWS) - 1


def test_results_of_unknown_calls_are_reported(spark):
    # Made up for this test: one call exists in another conversation only.
    rows = [(1, 0, "call", None, "a", "weather", use("gone"), 9), (1, 1, "result", "x", "a", None, None, 9),
            (1, 2, "call", None, "b", "weather", '{"days": 0, "city": {"$result": "other"}}', 9),
            (1, 3, "result", "x", "b", None, None, 9), (1, 4, "call", None, "c", "weather", use("a"), 9),
            (1, 5, "result", "x", "c", None, None, 9), (2, 0, "call", None, "other", "weather", '{"city": "Rome"}', 9),
            (2, 1, "result", "x", "other", None, None, 9)]
    tools = spark.createDataFrame([("weather", SCHEMA)], "name string, schema string")
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, COLUMNS), tools).collect()
    assert {(r.conv_id, r.position): r.problem for r in found if r.problem} == {
        (1, 0): "uses the result of unknown calls: gone",
        (1, 2): "$.days is out of range; uses the result of unknown calls: other"}
    assert all(r.place == r.position + 1 for r in found)


def test_odd_arguments_and_schemas_are_reported(spark):
    # Made up for this test: arguments and schemas that a careless reader would fail on.
    schemas = {"either": '{"type": ["object", "null"]}', "any": '{"properties": {"a": true, "b": false}}',
               "least": '{"properties": {"a": {"minimum": 3}}}', "kind": '{"type": "text"}', "list": "[1]", "cut": "{",
               "odd": '{"properties": 5}'}
    deep = "[" * 100_000 + "]" * 100_000
    cases = [("either", '{"a": "\\ud83d"}', None), ("either", "null", None), ("either", "3", "$ is not of type object or null"),
             ("any", '{"a": 1}', None), ("any", '{"b": 1}', "$.b is not allowed"), ("least", '{"a": "text"}', None),
             ("least", '{"a": true}', None), ("least", '{"a": 2}', "$.a is out of range"), ("either", deep, "arguments are nested too deeply"),
             ("either", '{"a": NaN}', "arguments are not JSON"), ("any", '{"\\ud83d": 1}', None),
             *[(name, '{"a": 1}', "the schema of the tool is broken") for name in ("kind", "list", "cut", "odd")]]
    rows = [(1, 2 * i + k, ("call", "result")[k], None, f"c{i}", name, given, 9) for i, (name, given, _) in enumerate(cases) for k in (0, 1)]
    tools = spark.createDataFrame(list(schemas.items()), "name string, schema string")
    found = {r.position: r for r in tool_calls.link_tool_calls(spark.createDataFrame(rows, COLUMNS), tools).collect()}
    assert [found[2 * i].problem for i in range(len(cases))] == [problem for _, _, problem in cases]
    assert '{"a":"\\ud83d"}' in found[0].json and all(json.loads(r.json) for r in found.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    tools = spark.createDataFrame([], "name string, schema string")
    assert tool_calls.link_tool_calls(none, tools).collect() == []
