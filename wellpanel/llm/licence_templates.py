"""The standard notices of common licences, by SPDX identifier."""

from __future__ import annotations

from itertools import product

# Identifier for files that reserve all rights and grant no licence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# Identifier, name, version and date of publication.
_GNU_LICENCES = [
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(SPDX identifier, notice text)`` pairs, one for each notice variant."""
    templates = [
        ("MIT", _MIT_GRANT),
        ("ISC", _ISC_GRANT),
        ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
        ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
        ("Apache-2.0", _APACHE_HEADER),
        ("Apache-2.0", "Apache License Version 2.0, January 2004"),
        ("MPL-2.0", _MOZILLA_HEADER),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ]
    names = [
        ("MIT", "the MIT License"),
        ("ISC", "the ISC License"),
        ("BSD-2-Clause", "the BSD 2-Clause License"),
        ("BSD-3-Clause", "the BSD 3-Clause License"),
        ("Apache-2.0", "the Apache License, Version 2.0"),
        ("MPL-2.0", "the Mozilla Public License Version 2.0"),
    ]
    for licence, name, version, date in _GNU_LICENCES:
        templates.append((licence, _GNU_HEADER.format(name=name, version=version)))
        templates.append((licence, f"{name} Version {version}, {date}"))
        names.append((licence, f"the {name}, version {version}"))
    for (code, terms), version in product(
        _CREATIVE_COMMONS_TERMS.items(), ("3.0", "4.0")
    ):
        names.append((f"CC-{code}-{version}", f"CC {code} {version}"))
        names.append(
            (f"CC-{code}-{version}", f"a Creative Commons {terms} {version} License")
        )
    for (licence, name), prefix in product(names, _NOTICE_PREFIXES):
        templates.append((licence, f"{prefix} {name}"))
    for licence in sorted({licence for licence, _ in templates}):
        templates.append((licence, f"SPDX-License-Identifier: {licence}"))
    return [*templates, (ALL_RIGHTS_RESERVED, "All rights reserved.")]
