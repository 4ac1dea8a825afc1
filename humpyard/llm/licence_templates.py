"""Licence notice templates: each family's common names and excerpts from its published text."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _gnu_family(abbrev: str, title: str) -> LicenceFamily:
    name = f"GNU {title} Public License"
    return LicenceFamily(
        (
            name,
            f"GNU {abbrev}",
            f"{abbrev}-2",
            f"{abbrev}-3",
            f"{abbrev} v2",
            f"{abbrev} v3",
        ),
        (f"you can redistribute it and/or modify it under the terms of the {name}",),
    )


def _creative_commons_family(code: str, terms: str) -> LicenceFamily:
    return LicenceFamily(
        (
            f"CC {code}",
            f"Creative Commons {terms}",
            f"creativecommons.org/licenses/{code.lower()}",
        )
    )


LICENCE_FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT License", "SPDX-License-Identifier: MIT", "opensource.org/licenses/MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
        ),
    ),
    "Apache": LicenceFamily(
        ("Apache License", "Apache-2.0", "Apache Software License"),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "GPL": _gnu_family("GPL", "General"),
    "LGPL": _gnu_family("LGPL", "Lesser General"),
    "AGPL": _gnu_family("AGPL", "Affero General"),
    "CC-BY": _creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC": _creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND": _creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "public-domain": LicenceFamily(
        ("CC0 1.0", "The Unlicense", "Public Domain Dedication"),
        ("This is free and unencumbered software released into the public domain",),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved",
            "Proprietary and confidential",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
}

# Boilerplate that commonly surrounds a licence name, and version suffixes that may follow the name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This program is free software, published under the {}",
    "Text is available under {}; additional terms may apply",
    "Use of this source code is governed by the {} that can be found in the LICENSE file",
    "Copyright (c) the authors. License: {}",
    "SPDX-License-Identifier: {}",
)
VERSION_SUFFIXES = (
    "",
    "",
    " 4.0",
    " 3.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3 or later",
)
