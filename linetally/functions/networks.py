"""Map IP addresses to their enclosing subnets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"


def networks_of(ip: Column) -> Column:
    """Return the /24, /16, /8 and /0 CIDR blocks of a valid IPv4 address, or ``["other"]`` for any other input."""
    cidr_blocks = [
        F.concat(
            F.substring_index(ip, ".", num_octets),
            F.lit(".0" * (4 - num_octets) + f"/{8 * num_octets}"),
        )
        for num_octets in (3, 2, 1)
    ]
    return F.when(ip.rlike(_IPV4), F.array(*cidr_blocks, F.lit("0.0.0.0/0"))).otherwise(
        F.array(F.lit("other"))
    )
