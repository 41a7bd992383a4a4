"""Templates for license detection: the names of public licenses and their standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies a license.

    A passage matches if its word-level edit distance is at most ``tolerance_percent`` of the
    template length and it contains the ``required`` phrase, which disambiguates similar notices.
    """

    label: str
    text: str
    tolerance_percent: int = 0
    required: str = ""


# The three license names counted in every report.
BASE_PHRASES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Additional license names and identifiers, which must match word for word.
LICENSE_NAMES = (
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# The opening words of each license's standard notice.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        tolerance_percent=20,
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        tolerance_percent=20,
        required="Apache",
    ),
    *(
        LicenseTemplate(
            label,
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {name} Public License as published by the Free Software Foundation",
            tolerance_percent=20,
            required=name,
        )
        for label, name in (
            ("gpl", "GNU General"),
            ("lgpl", "Lesser General"),
            ("agpl", "Affero General"),
        )
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        tolerance_percent=20,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        tolerance_percent=20,
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        tolerance_percent=20,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
        tolerance_percent=20,
    ),
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *LICENSE_NOTICES)
