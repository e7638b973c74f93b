"""Default templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence's SPDX id and reference text. A match must contain `phrase`, which disambiguates similar licences."""

    licence: str
    text: str
    phrase: str = ""


# Published texts of the short permissive licences and standard headers of the longer licences.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version."""

# SPDX ids with the names and versions used in licence notices.
_GNU_LICENCES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (licence, f"the {name}, version {version}")
        for licence, name, version in _GNU_LICENCES
    ),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS_TERMS),
    *(
        (f"CC-{terms}-4.0", f"a Creative Commons {name} 4.0")
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
    ),
)


def _build_gnu_template(licence: str, name: str, version: str) -> Template:
    phrase = f"{name} as published by the Free Software Foundation, either version {version} of"
    return Template(licence, _GNU_HEADER.format(name=name, version=version), phrase)


TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template(
        "BSD-3-Clause", f"{_BSD_TWO_CLAUSES}\n{_BSD_THIRD_CLAUSE}", "endorse or promote"
    ),
    Template("Unlicense", _UNLICENSE),
    Template("Apache-2.0", _APACHE_HEADER, "Apache License, Version 2.0"),
    Template("MPL-2.0", _MOZILLA_HEADER, "v. 2.0"),
    *(_build_gnu_template(*licence) for licence in _GNU_LICENCES),
    *(Template(licence, f"Licensed under {name}", name) for licence, name in _NAMES),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "All rights reserved"
    ),
)
