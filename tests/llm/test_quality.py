import pytest
from haulcast.llm.quality import QualityRules


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("A plain sentence, with a bar | in it.", None),
        ("これは文です。", None),
        ("Home | World news | Shop", "navigation"),
        ("Shop > Garden > Tools", "navigation"),
        ("  Read more »", "navigation"),
        ("© Nobody. All Rights Reserved.", "boilerplate"),
        (
            "They changed the privacy policy, "
            + "and then some more, " * 8
            + "it seems.",
            None,
        ),
        ("a heading without any mark", "punctuation"),
        ("BUY!!! NOW!!! $$$", "punctuation"),
    ],
)
def test_line_rules_report_expected_violation(line, fault):
    assert (
        QualityRules().line_fault(line.encode(), len(line.split()), repeated=False)
        == fault
    )
