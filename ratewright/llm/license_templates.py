"""Default templates for the license scanner.

Includes standard notices and SPDX tags, the texts of short public licenses, and the opening lines of long ones.
"""

from typing import NamedTuple

# License id for texts that reserve all rights and grant none.
PROPRIETARY_LICENSE_ID = "LicenseRef-Proprietary"


class Template(NamedTuple):
    """A reference text for the license with the given SPDX id.

    `key_phrases` are `|`-separated parts of `text` that a match must contain with no missing or inserted words.
    They distinguish a license from similar ones.
    """

    license: str
    key_phrases: str
    text: str


GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""
# SPDX id, name, version and date of the GNU licenses.
GNU_LICENSES = [
    ("GPL-1.0", "General Public License", "1", "February 1989"),
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
    ("GFDL-1.2", "Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "Free Documentation License", "1.3", "3 November 2008"),
]
GNU_DOCUMENT_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the
GNU {name}, Version {version} or any later version published by the Free Software Foundation"""
# Short and long names of the Creative Commons licenses.
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
MOZILLA_1_HEADER = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License."""
ARTISTIC_OPENING = """The "Artistic License". Preamble. The intent of this document is to state the conditions under
which a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control over the
development of the package"""

TEXT_TEMPLATES = [
    Template("Apache-2.0", "", "Licensed under the Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache License, Version 2.0", APACHE_HEADER),
    Template("Apache-2.0", "", "Apache License Version 2.0, January 2004"),
    Template("MIT", "", "Released under the MIT License"),
    Template("MIT", "", "Licensed under the MIT License"),
    Template("MIT", "", MIT_GRANT),
    Template("BSD-2-Clause", "", BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", "endorse", f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"),
    Template("ISC", "", ISC_GRANT),
    Template("MPL-1.1", "Mozilla Public License Version 1.1", MOZILLA_1_HEADER),
    Template("MPL-1.1", "", "Mozilla Public License Version 1.1. 1. Definitions"),
    Template("MPL-2.0", "Mozilla Public License|2.0", MOZILLA_HEADER),
    Template("MPL-2.0", "", "Mozilla Public License Version 2.0. 1. Definitions"),
    Template("Artistic-1.0", "Artistic License", ARTISTIC_OPENING),
    Template(
        "Unlicense",
        "",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "", "CC0 1.0 Universal"),
    *[
        Template(
            spdx_id,
            f"GNU {name}|version {version}",
            notice.format(name=name, version=version, date=date),
        )
        for spdx_id, name, version, date in GNU_LICENSES
        for notice in (
            "licensed under the GNU {name}, version {version}",
            "GNU {name} Version {version}, {date}",
            GNU_DOCUMENT_NOTICE if spdx_id.startswith("GFDL") else GNU_NOTICE,
        )
    ],
    *[
        Template(f"CC-{short_name}-4.0", "", notice)
        for short_name, long_name in CREATIVE_COMMONS
        for notice in (
            f"Licensed under CC {short_name} 4.0",
            f"under a Creative Commons {long_name} 4.0 International",
        )
    ],
]

TEMPLATES = [
    *TEXT_TEMPLATES,
    *[
        Template(spdx_id, "", f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in sorted({t.license for t in TEXT_TEMPLATES})
    ],
    Template(PROPRIETARY_LICENSE_ID, "", "All rights reserved"),
]
