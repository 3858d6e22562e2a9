from carelens.documents.parsing import parse_documents
from tests.support import make_df, rows


def parse_json_strings(spark, json_strings, *type_filters):
    return parse_documents(
        make_df(spark, list(enumerate(json_strings)), "doc_id int, doc string"),
        type_filters,
    )


def test_type_and_kind_filters_keep_all_matching_documents(spark):
    json_strings = [
        '{"type": "\\u0043lient"}',
        '{"eventType": "Out of Area Service - Vaccination"}',
        '{"type": "Event", "note": "Client"}',
        '{"type": "Event", "eventType": "Update Birth Registration"}',
        '{"eventType": "Birth Registration"}',
        None,
    ]
    assert rows(
        parse_json_strings(spark, json_strings, "Client", "vaccination", "birth"),
        "doc_id",
    ) == [(0,), (1,)]


def test_numeric_answers_preserve_original_formatting(spark):
    answers = '"obs": [{"values": [7.50]}, {"values": [0.0005, 1]}, {"values": [null, "x"]}, {"values": [true]}]'
    parsed_df = parse_json_strings(
        spark, [f"{{{answers}}}", f'{{"addresses": 5, {answers}}}']
    )
    assert rows(parsed_df, "doc_id", "answers.value") == [
        (doc_id, ["7.50", "0.0005", None, "true"]) for doc_id in (0, 1)
    ]
