"""Licence notices are found in made-up texts, and everyday sentences are left alone."""

import random

from dbfleet.llm import licenses


def test_finds_families(spark, docs):
    pick = random.Random(1)
    plain = lambda: " ".join("".join(pick.choices(["the", "of", "er", "ing", "lo"], k=pick.randrange(1, 4))) for _ in range(30))
    model = licenses.learn_licenses(docs([(i, plain() + "\n" + plain()) for i in range(50)]))
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": ["GPL"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
        "Released under the MIT License.": ["MIT"], "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "Licensed under CC BY 4.0.": ["CC-BY"], "Licensed under the GNU Lesser General Public License, version 3": ["LGPL"],
        "Code: released under the MIT License.\n" + plain() + "\nText: licensed under CC BY-SA 4.0.": ["CC-BY-SA", "MIT"],
        "Her driving license was released by the general public.": [], "A licence under the seat, version 2.0.": [], plain(): [], "": [],
    }
    rows = [(i, f"{plain()}\n{text}\n{plain()}") for i, text in enumerate(cases)] + [(90, None), (None, "x " * 50_000), (91, ""), (91, "")]
    found = {r.doc_id: r for r in licenses.find_licenses(docs(rows), model).collect()}
    assert [found[i].families for i in range(len(cases))] == list(cases.values())
    assert found[0].notices[0].paragraph == 1 and not found[90].notices and not found[None].notices


WRAPPED = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "BSD": """BSD 3-Clause License

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
}
WRAPPED |= {family: WRAPPED["GPL"].replace("GNU", f"GNU {name}") for family, name in (("AGPL-3.0", "Affero"), ("LGPL", "Lesser"))}


def test_finds_notices_wrapped_over_lines():
    model = licenses.LicenseModel(["the cat sat on the mat of the house", "a report on the state of the roads"] * 20)
    for family, text in WRAPPED.items():
        notices = model.scan(f"Some words of the author\n{text}\nand more of them")
        assert [n["family"] for n in notices] == [family]
    assert model.scan("one\n" + WRAPPED["BSD"])[0]["paragraph"] == 3
    assert [n["family"] for n in model.scan(WRAPPED["BSD"] + "\n" + WRAPPED["GPL"])] == ["BSD", "GPL"]


def test_empty_corpus(docs):
    assert licenses.find_licenses(docs([]), licenses.learn_licenses(docs([]))).count() == 0
