"""Default templates for licence detection: licence names and standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a licence, with the ``phrases`` that a match must contain verbatim.

    If ``phrases`` is empty, the entire ``wording`` must match word for word.
    """

    label: str
    wording: str
    phrases: tuple[str, ...] = ()


# Any mention of one of these names is enough to assign its label.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Licence identifiers and the opening words of standard licence notices.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("Redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("cc-by-4.0", "CC BY 4.0"),
    LicenseTemplate("cc-by-4.0", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa-4.0", "CC BY-SA 4.0"),
    LicenseTemplate("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    LicenseTemplate("cc-by-nc-4.0", "CC BY-NC 4.0"),
    LicenseTemplate("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
