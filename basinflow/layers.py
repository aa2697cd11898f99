"""Layer names of the tile table.

These names must match the stored tile table exactly.
"""

# The nine layers the flash-flood model reads, in the model's feature order.
FLASH_LAYERS = [
    "twi",
    "geofloodindex_local",
    "finalelevationstream_local",
    "distancestream_local",
    "finalcontribarea_local",
    "geofloodindex_nonlocal",
    "finalelevationstream_nonlocal",
    "distancestream_nonlocal",
    "finalcontribarea_nonlocal",
]

# Every per-cell layer stored in a tile, in table order.
ALL_LAYERS = [
    "elevation",
    "twi",
    "geofloodindex_local",
    "geofloodindex_nonlocal",
    "finalelevationstream_local",
    "finalelevationstream_nonlocal",
    "distancestream_local",
    "distancestream_nonlocal",
    "finalcontribarea_local",
    "finalcontribarea_nonlocal",
    "riverinefloodindex_local",
    "riverinefloodindex_nonlocal",
    "heatmap_pluvial",
    "heatmap_riverine",
    "threshold_runoff",
]

# Layers that carry data only inside the basin outline: buffer cells hold
# no data in any of them.
DATA_LAYERS = [name for name in ALL_LAYERS if name != "elevation"]

HEATMAP_LAYERS = ["heatmap_pluvial", "heatmap_riverine"]

# Whole runoff depths (inches) covered by the model bank.
BANK_DEPTHS = list(range(1, 11))
