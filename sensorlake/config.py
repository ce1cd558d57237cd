"""Fleet conventions shared by every job: storage roots, sensor names and fixed settings."""

from __future__ import annotations

# Roots under which the listing and the export tables name their files.
RECORDINGS_ROOT = "file:/fleet/recordings/"
EXPORTS_ROOT = "file:/fleet/exports/"
# Where vehicles drop their files before they are sorted into recordings.
INCOMING_ROOT = "file:/fleet/incoming/"

# Directory holding compressed copies staged for upload; never a recording of its own.
STAGING_DIR = "compressed_rosbags"
MANIFEST_NAME = "metadata.yaml"
EXPORT_MANIFEST_NAME = "export_metadata.yaml"
LEDGER_NAME = "upload_metadata.json"
TRANSFORMS_SUFFIX = "extrinsics/transforms.yaml"
LOG_SUFFIX = ".mcap"
TRAJECTORY_SUFFIX = ".tum"

# Camera grid of the labelling sample: name, row, col, in sample output order.
CAMERA_LAYOUT = [
    ("fsp_l", 0, 1),
    ("fsp_r", 0, 2),
    ("rsp_l", 1, 1),
    ("rsp_r", 1, 2),
    ("lspf_r", 0, 0),
    ("lspr_l", 1, 0),
    ("rspf_l", 0, 3),
    ("rspr_r", 1, 3),
]

LIDAR_FRAME = "lidar_top"
LIDAR_SENSOR_NAME = "lidar top"
DEFAULT_Z = -1.78
POINTCLOUD_TASK = "pointcloud-cuboid-sequence"
IMAGE_TASK = "image-vector-sequence"
DATASET_TASK = "multisensor-sequence"
DATASET_CATEGORY = "street_scenery"
DISTORTION_MODEL = "brown-conrady"
UPLOAD_FAIL = "UPLOAD_FAIL"

# Message type names the jobs key on.
POINTCLOUD_TYPE = "sensor_msgs/msg/PointCloud2"
IMAGE_TYPE = "sensor_msgs/msg/CompressedImage"
CAMERA_INFO_TYPE = "sensor_msgs/msg/CameraInfo"
TF_TYPE = "tf2_msgs/msg/TFMessage"

# Export rule types.
RULE_LIDAR = "PointCloud2"
RULE_IMAGE = "CompressedImage"
RULE_CAMERA_INFO = "CameraInfo"
RULE_TF = "TF"

# Nearest-image match window between a lidar sweep and a camera image.
SYNC_TOLERANCE_NS = 50_000_000

# Recompression block size used by the vehicle uploader (60 MiB).
COMPACT_BLOCK_BYTES = 62_914_560

# Where uploads land on the ingest server, and the backup bucket.
INGEST_ROOT = "/srv/ingest/recordings/"
BACKUP_BUCKET = "fleet-backup"
DRYRUN_UUID = "dryrun-uuid"

# Sequences without a numeric suffix sort as this number when datasets are enumerated.
SEQUENCE_NUMBERLESS_RANK = 10000
