"""Publish-side parsing and validation on made-up requests, including odd ones."""

from tidewater.operators import records as R


def test_validation_reasons(spark):
    rows = [
        (1, '{"email": "email@email.com", "firstName": "Bob", "lastName": "Jones"}'),
        (2, '{"email": "a", "firstName": "b"}'),
        (3, '{"email": "a", "firstName": "b", "lastName": null}'),
        (4, '{"email": 1, "firstName": "b", "lastName": "c"}'),
        (5, "{oops"),
        (6, None),
        (7, ""),
        (8, '[{"email": "a"}]'),
        (9, '{"email": "a", "firstName": "b", "lastName": "c"} trailing'),
        (10, '{"email": "x", "email": "y", "firstName": "b", "lastName": "c", "age": 3}'),
        (11, '{"email": "\\u00e9", "firstName": " ", "lastName": ""}'),
        (12, "email=a"),
        (13, '{"email": "a", "firstName": ["b"], "lastName": "c"}'),
        *((20 + i, '{"email": "a", "firstName": "b", "lastName": "c"}' + tail) for i, tail in enumerate(("] junk", "} junk", ", {}", ', "y": 1', "] , [", " \n"))),
    ]
    df = spark.createDataFrame(rows, "request_id long, json string")
    with R.duplicate_members_last_wins(spark):
        out = {r.request_id: r for r in R.parse_records(df).collect()}
    assert out[1].reason is None and out[1].lastName == "Jones"
    assert out[2].reason == "missing_field"
    assert out[3].reason == "missing_field"
    assert out[4].reason == "wrong_type" and out[4].email is None
    assert [out[i].reason for i in (5, 6, 7, 8, 9, 12, 20, 21, 22, 23, 24)] == ["not_json"] * 11
    assert out[25].reason is None
    assert out[10].reason is None and out[10].email == "y"
    assert out[11].reason is None and (out[11].email, out[11].firstName) == ("é", " ")
    assert out[13].reason == "wrong_type"


def test_message_keys(spark):
    df = spark.createDataFrame([(1, "k1"), (2, None), (3, ""), (4, " ")], "request_id long, key string")
    out = {r.request_id: r for r in R.with_message_key(df).collect()}
    assert out[1].msg_key == "k1" and not out[1].generated
    assert out[4].msg_key == " " and not out[4].generated
    assert out[2].generated and out[3].generated and out[2].msg_key != out[3].msg_key
    assert len(out[2].msg_key) == 36 and out[2].msg_key[14] == "4"


def test_blocked_row_number(spark):
    df = spark.createDataFrame([("t", i * 7) for i in range(50)] + [("u", 3)], "g string, o long")
    out = R.blocked_row_number(df, ["g"], ["o"], block=16).collect()
    assert sorted((r.g, r.o, r.seq) for r in out) == [("t", i * 7, i + 1) for i in range(50)] + [("u", 3, 1)]
