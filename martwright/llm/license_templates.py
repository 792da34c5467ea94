"""Standard license notice templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier and one variant of its notice text."""

    license: str
    wording: str


# License names as they appear in short notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
}

# Each GNU license's title and version.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons license codes, versions and the full name of each abbreviation.
_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Official license grants and file headers, excluding disclaimers.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    {} as published by the Free Software Foundation, either version {} of the License"""
_NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for the full notices, short notices and SPDX tags of common licenses."""
    templates = [LicenseTemplate(*notice) for notice in _NOTICES.items()]
    license_names = dict(_LICENSE_NAMES)
    for license_id, (title, version) in _GNU_LICENSES.items():
        templates.append(
            LicenseTemplate(license_id, _GNU_HEADER.format(title, version))
        )
        license_names[license_id] = [f"the {title}, version {version}"]
    for code in _CC_CODES:
        terms = "-".join(_CC_TERMS[abbreviation] for abbreviation in code.split("-"))
        for version in _CC_VERSIONS:
            aliases = [f"CC {code} {version}", f"a Creative Commons {terms} {version}"]
            license_names[f"CC-{code}-{version}"] = aliases
    for license_id, aliases in license_names.items():
        templates += [
            LicenseTemplate(license_id, f"Licensed under {name}") for name in aliases
        ]
        templates.append(
            LicenseTemplate(license_id, f"SPDX-License-Identifier: {license_id}")
        )
    return templates
