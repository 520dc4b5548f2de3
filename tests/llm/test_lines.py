from marquee.llm import lines


def texts(spark, rows, min_sites=10):
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = lines.remove_boilerplate(df, min_sites).collect()
    assert sorted((r["doc_id"], r["source"] or "") for r in found) == sorted((k, s or "") for k, _, s in rows)
    return {r["doc_id"]: r["text"] for r in found}


def test_shared_lines_go_and_exact_copies_stay(spark):
    """Made-up pages of 12 sites: one footer on all, one on three, and a page copied to all sites."""
    rows = [(i, f"page {i} says\n All rights reserved \nmore of {i}", f"s{i}") for i in range(12)]
    rows += [(20 + i, f"other {i}\nseen on three sites\nend {i}", f"s{i}") for i in range(3)]
    rows += [(40 + i, "a copied page\nwith the same\nthree lines", f"s{i}") for i in range(12)]
    rows += [(60, None, "s1"), (61, "", None), (62, "All rights reserved", None), (62, "All rights reserved", None)]
    found = texts(spark, rows)
    changed = {k: f"page {k} says\nmore of {k}" if k < 12 else "" for k in [*range(12), 62]}
    assert sum(found[k] != t for k, t in changed.items()) == 1
    assert all(found[k] == t for k, t, _ in rows if k not in changed)
    cut = texts(spark, rows, 3)
    assert sum(cut[20 + i] == f"other {i}\nend {i}" for i in range(3)) == 2 and cut[40] == rows[15][1]


def test_menus_go_from_pages_that_hold_little_else(spark):
    """Made-up pages: six words of their own below a menu of 80 lines, on 20 sites."""
    menu = "\n".join(f"entry {i} of the menu" for i in range(80))
    rows = [(i, f"{menu}\n" + " ".join(f"own{i}x{j}" for j in range(6)), f"s{i % 20}") for i in range(60)]
    found = texts(spark, rows)
    assert sum(t.startswith("own") for t in found.values()) == 59 and sum(menu in t for t in found.values()) == 1


def test_an_article_with_changes_survives_once(spark):
    """A made-up article with a new date on each of 12 sites, and pages with a footer of three lines below a blank one."""
    footer = "\n\nAbout us\nTerms of use\nAll rights reserved"
    article = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) for i in range(60))
    rows = [(i, " ".join(f"own{i}n{j}" for j in range(30)) + footer, f"s{i % 12}") for i in range(36)]
    rows += [(100 + i, f"{article}\nprinted on day {i}", f"s{i}") for i in range(12)]
    found = texts(spark, rows)
    assert sorted(t.replace(article + "\n", "whole ") if article in t else t for k, t in found.items() if k >= 100)[-1].startswith("whole printed on day")
    assert sum(article in t for t in found.values()) == 1 and sum(t.startswith("printed on day") for t in found.values()) == 11
    assert sum(found[k].endswith(footer) for k in range(36)) <= 1


def test_odd_rows(odd, empty):
    found = lines.remove_boilerplate(odd, 3)
    assert found.columns == odd.columns and found.exceptAll(odd).count() == 0 and found.count() == odd.count()
    assert lines.remove_boilerplate(empty, 3).count() == 0
