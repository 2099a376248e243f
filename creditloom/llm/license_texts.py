"""Text templates for common licenses and license notices."""

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """One text variant of a license. `marks` lists its key phrases, rarest first.

    A match must contain every key phrase except those in `optional`, which are not needed to
    distinguish this template from others.
    """

    license: str
    terms: str
    marks: tuple[str, ...]
    text: str
    optional: tuple[str, ...] = ()


# Maps each SPDX identifier to its category, followed by the names used for it in notices.
_LICENSE_NAMES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0"),
    "Unlicense": ("public_domain", "Unlicense", "The Unlicense"),
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": ("non_commercial", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("non_commercial", "CC BY-NC-ND 4.0"),
}
# These can also mean a color, a verb and a web server, so they only match after "under".
_AMBIGUOUS_NAMES = ("CC0", "Unlicense", "Apache 2.0")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """ Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License"""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_GNU_VERSIONS = {
    "LGPL-2.1": ("GNU Lesser General", "2.1"),
    "LGPL-3.0": ("GNU Lesser General", "3"),
    "GPL-2.0": ("GNU General", "2"),
    "GPL-3.0": ("GNU General", "3"),
    "AGPL-3.0": ("GNU Affero General", "3"),
}

_UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, category, (name, "under"), f"under {name}")
        for spdx_id, (category, *names) in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(spdx_id, category, (name,), name)
        for spdx_id, (category, *names) in _LICENSE_NAMES.items()
        for name in names
        if name not in _AMBIGUOUS_NAMES
    ),
    *(
        LicenseTemplate(
            spdx_id, category, ("SPDX", spdx_id), f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id, (category, *_) in _LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(
            spdx_id,
            "copyleft",
            (name, f"version {version}"),
            _GNU.format(name, version),
        )
        for spdx_id, (name, version) in _GNU_VERSIONS.items()
    ),
    LicenseTemplate("Unlicense", "public_domain", ("unencumbered",), _UNLICENSE),
    LicenseTemplate(
        "MIT", "permissive", ("sublicense",), _MIT, optional=("sublicense",)
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        ("hereby", "without fee"),
        _ISC,
        optional=("hereby", "without fee"),
    ),
    LicenseTemplate("Apache-2.0", "permissive", ("Apache License", "2.0"), _APACHE),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        ("redistributions",),
        _BSD,
        optional=("redistributions",),
    ),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", ("endorse",), _BSD + _BSD_THIRD_CLAUSE
    ),
    LicenseTemplate("MPL-2.0", "copyleft", ("Mozilla Public", "2.0"), _MOZILLA),
    LicenseTemplate(
        "All-Rights-Reserved",
        "reserved",
        ("all rights reserved",),
        "All rights reserved.",
    ),
)
