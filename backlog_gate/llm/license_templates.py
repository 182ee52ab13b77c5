"""Notice templates for common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice variant. Licences in the same ``family`` have near-identical wording."""

    license: str
    family: str
    text: str


def _gnu_templates(code: str, name: str, version: str) -> list[Template]:
    spdx_id = f"{code}-{float(version)}"
    notices = (
        f"Licensed under the {name}, version {version}.",
        f"You can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.",
    )
    return [Template(spdx_id, "GNU", text) for text in notices]


def _creative_commons_templates(code: str, name: str, version: str) -> list[Template]:
    notices = (
        f"Licensed under CC {code} {version}.",
        f"Licensed under a Creative Commons {name} {version}",
    )
    return [Template(f"CC-{code}-{version}", "CC", text) for text in notices]


_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Short notices and the grant clause from each licence's full text.
_OTHER_NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "BSD-3-Clause": (
        "Nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": (
        "Under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction.",
    ),
    "MPL-2.0": ("Subject to the terms of the Mozilla Public License, v. 2.0.",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = (
    *(
        Template(name, name, text)
        for name, texts in _OTHER_NOTICES.items()
        for text in texts
    ),
    *(template for terms in _GNU_LICENSES for template in _gnu_templates(*terms)),
    *(
        template
        for terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
        for template in _creative_commons_templates(*terms, version)
    ),
)
