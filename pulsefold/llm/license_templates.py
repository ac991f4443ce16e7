"""Notice templates for common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. ``key_words`` distinguish it from similar licenses and must all be aligned."""

    license: str
    text: str
    key_words: str = ""


# Standard notices and grants, as published by the license stewards.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_NOTICES = (
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache 2.0",
    ),
    LicenseTemplate(
        "GPL-2.0", _GNU_NOTICE.format("General Public License", "2"), "GNU 2"
    ),
    LicenseTemplate(
        "GPL-3.0", _GNU_NOTICE.format("General Public License", "3"), "GNU 3"
    ),
    LicenseTemplate(
        "LGPL-3.0",
        _GNU_NOTICE.format("Lesser General Public License", "3"),
        "GNU Lesser 3",
    ),
    LicenseTemplate(
        "AGPL-3.0",
        _GNU_NOTICE.format("Affero General Public License", "3"),
        "GNU Affero 3",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
        "endorse",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# License names used in one-line statements, with their required keywords.
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "GNU Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "GNU Affero 3"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License 2.0", "Mozilla 2.0"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (f"CC-{terms}-4.0", f"CC {terms} 4.0", f"CC {terms} 4.0")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    ),
)

STANDARD_TEMPLATES = _NOTICES + tuple(
    LicenseTemplate(spdx_id, f"{verb} under {name}.", keywords)
    for spdx_id, name, keywords in _LICENSE_NAMES
    for verb in ("Licensed", "Released")
)
