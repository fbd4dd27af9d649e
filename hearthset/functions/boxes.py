"""Parse and normalize bounding box annotations in ``x,y,w,h`` format."""

from hearthset.functions.sql import let

_NUMBER_PATTERN = r" *[0-9]+(?:\.[0-9]+)? *"


def parse_box(text: str) -> str:
    """Parse a box into an array of four doubles, or null if the text is malformed or the box has zero area."""
    is_well_formed = rf"{text} RLIKE r'^{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN}){{3}}\z'"
    coords = f"try_cast(split({text}, ',') AS array<double>)"
    return f"IF({is_well_formed}, {let('box', coords, 'IF(box[2] > 0 AND box[3] > 0, box, NULL)')}, NULL)"


def normalize_box(box: str, width: str, height: str) -> str:
    """Clip a box to the image and return its centre x, centre y, width and height, normalized by the image size.

    Returns null if the clipped box has zero area.
    """
    clipped_edges = f"""array(
        least({box}[0], {width}), least({box}[0] + {box}[2], {width}),
        least({box}[1], {height}), least({box}[1] + {box}[3], {height}))"""
    normalized = f"""array(
        (edge[0] + edge[1]) / 2 / {width}, (edge[2] + edge[3]) / 2 / {height},
        (edge[1] - edge[0]) / {width}, (edge[3] - edge[2]) / {height})"""
    return let(
        "edge",
        clipped_edges,
        f"IF(edge[1] > edge[0] AND edge[3] > edge[2], {normalized}, NULL)",
    )
