"""Connected components against a plain search, in one go and link by link."""

import random

from visitflow.llm.components import components


def _plain(links):
    label = {i: i for link in links for i in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def _found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_components_equal_a_plain_search(spark):
    draw = random.Random(3)
    path = [(i, i + 1) for i in range(100, 117)]
    star = [(7, i) for i in range(200, 220)]
    links = path + star + [tuple(draw.sample(range(300, 340), 2)) for _ in range(25)]
    draw.shuffle(links)
    frame = [spark.createDataFrame(part, "a long, b long") for part in (links[:30], links[30:], links)]
    whole = _plain(links)
    assert _found(components(frame[2])) == whole
    assert _found(components(frame[1], components(frame[0]))) == whole


def test_stars_and_no_links_need_no_round(spark):
    assert _found(components(spark.createDataFrame([(5, 2), (2, 9), (5, 2)], "a long, b long"))) == {2: 2, 5: 2, 9: 2}
    assert _found(components(spark.createDataFrame([], "a long, b long"))) == {}
