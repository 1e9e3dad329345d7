"""Notice templates and phrases used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a license notice, with keywords that distinguish it from related licenses.

    A block similar to ``text`` is assigned ``label`` if it contains all ``required`` words and
    none of the ``excluded`` ones.
    """

    label: str
    text: str
    required: str = ""
    excluded: str = ""


# Maps phrases to labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Creative Commons conditions beyond attribution, mapped from abbreviation to full name.
_CC_CONDITIONS = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
_CC_VARIANTS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
# The distinguishing word in each GNU license's name.
_GNU_VARIANTS = {"gpl": "", "lgpl": "Lesser", "agpl": "Affero"}


def _build_cc_templates(conditions: tuple[str, ...]) -> tuple[LicenseTemplate, ...]:
    label = "-".join(("cc-by", *conditions))
    full_name = " ".join(
        ("Attribution", *(_CC_CONDITIONS[abbr] for abbr in conditions))
    )
    excluded = " ".join(
        f"{abbr} {name}"
        for abbr, name in _CC_CONDITIONS.items()
        if abbr not in conditions
    )
    return (
        LicenseTemplate(label, f"Licensed under {label} 4.0", label, excluded),
        LicenseTemplate(
            label,
            f"Licensed under a Creative Commons {full_name} 4.0 International License",
            f"Creative Commons {full_name} License",
            excluded,
        ),
    )


def _build_gnu_templates(label: str, variant: str) -> tuple[LicenseTemplate, ...]:
    name = f"GNU {variant} General Public License"
    excluded = " ".join(other for other in _GNU_VARIANTS.values() if other != variant)
    return (
        LicenseTemplate(label, f"Licensed under the {name}", name, excluded),
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}"),
        LicenseTemplate(
            label,
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the {name} as published by the Free Software Foundation",
            name,
            excluded,
        ),
    )


# The standard notices and opening sentences of widely used licenses.
TEMPLATES = (
    LicenseTemplate("reserved", "All rights reserved"),
    LicenseTemplate("mit", "Released under the MIT License", "MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        "Apache License 2",
    ),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0", "Apache 2"),
    LicenseTemplate("bsd", "Released under the BSD License", "BSD License"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        "fee",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License",
    ),
    LicenseTemplate(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
        "GNU Free Documentation License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", "CC0"),
    *(
        template
        for conditions in _CC_VARIANTS
        for template in _build_cc_templates(conditions)
    ),
    *(
        template
        for item in _GNU_VARIANTS.items()
        for template in _build_gnu_templates(*item)
    ),
)
