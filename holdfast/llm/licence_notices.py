"""Standard notices for common licence families, used as training data for the licence classifier."""

UNKNOWN = "unknown"

NOTICES = {
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "MIT": [
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "proprietary": [
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    # Notices for licences outside the families above.
    UNKNOWN: [
        "Licensed under the License.",
        "Licensed under the Artistic License, Version 2.0.",
        "Licensed under the Boost Software License, Version 1.0.",
        "Licensed under the European Union Public License, version 1.",
        "Licensed under the GNU Free Documentation License.",
        "Licensed under the terms of the license that can be found in the LICENSE file.",
        "Use of this software is subject to the terms of the end user license agreement.",
        "SPDX-License-Identifier:",
    ],
}

# Abbreviated family names used in short notices.
SHORT_NAMES = {
    "AGPL": ["AGPL"],
    "Apache": ["Apache", "Apache 2.0"],
    "BSD": ["BSD"],
    "CC-BY": ["CC BY"],
    "CC-BY-NC": ["CC BY-NC"],
    "CC-BY-ND": ["CC BY-ND"],
    "CC-BY-SA": ["CC BY-SA"],
    "GPL": ["GPL"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL"],
    "MIT": ["MIT"],
    "MPL": ["MPL"],
    "public-domain": ["CC0"],
}
# Used for training only, not to confirm predictions: they are so short that ordinary prose often matches them.
SHORT_NOTICE_TEMPLATES = [
    "Licensed under {}",
    "Released under {}",
    "{} License",
    "License: {}",
]
# Negative examples that mention a licence name without declaring a licence.
MENTION_TEMPLATES = ["the {}", "{} ... the license"]

# Interchangeable notice prefixes. The first is replaced with each of the others to generate variants.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "Published under",
    "This work is licensed under",
    "This project is available under",
    "This software is provided under the terms of",
]
