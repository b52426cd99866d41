"""Phrase and notice templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. A ``min_score`` of 1 requires an exact match; lower values allow fuzzy matches."""

    label: str
    text: str
    min_score: float = 1.0

    def __post_init__(self):
        if not 0.5 < self.min_score <= 1:
            raise ValueError(
                f"min_score must be above 0.5 and at most 1, not {self.min_score}"
            )


NOTICE_MIN_SCORE = 0.7

# Phrases whose occurrences are counted and reported separately.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Names and identifiers of common licenses.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Grant clauses from the standard notices that license stewards publish for inclusion in a work.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        NOTICE_MIN_SCORE,
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        NOTICE_MIN_SCORE,
    ),
    *(
        LicenseTemplate(
            label,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
            "as published by the Free Software Foundation",
            NOTICE_MIN_SCORE,
        )
        for label, name in (
            ("gpl", "GNU General Public License"),
            ("lgpl", "GNU Lesser General Public License"),
            ("agpl", "GNU Affero General Public License"),
        )
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        NOTICE_MIN_SCORE,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        NOTICE_MIN_SCORE,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        NOTICE_MIN_SCORE,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        NOTICE_MIN_SCORE,
    ),
)

TEMPLATES = BASE_PHRASES + NAME_TEMPLATES + NOTICE_TEMPLATES
