"""Name builders for network model zones, routers and links. They take and return SQL expressions.

The names are output labels only. Host and site names can contain hyphens, so two links can have
the same label. Always use the underlying columns as grouping and join keys.

Directions are relative to the storage element (SE): data moves ``to`` it or ``from`` it.
"""

TO_SE = "to"
FROM_SE = "from"

# Central services, connected to every site and SE.
SERVICES_ZONE = "Services"
SERVICES_ROUTER = "Services_router"
SERVICE_LINK = "service_link"


def by_direction(to_se: str, from_se: str, reverse: bool = False) -> str:
    """Select the expression for the row's direction, or the opposite one if `reverse` is set."""
    return f"IF(direction = '{FROM_SE if reverse else TO_SE}', {to_se}, {from_se})"


def zone_id(name: str) -> str:
    return f"concat('AS_', {name})"


def router(owner: str) -> str:
    return f"concat({owner}, '_router')"


def gateway_zone_id(site: str) -> str:
    return f"concat({zone_id(site)}, '_gw')"


def backbone_id(site: str) -> str:
    return f"concat({site}, '_backbone')"


def shared_link_id(owner: str) -> str:
    """Build the ID of the single link shared by all traffic of an SE or cluster."""
    return f"concat({owner}, '_link')"


def se_link_id(reverse: bool = False) -> str:
    """Build the ID of the inbound or outbound link of the row's SE."""
    return by_direction(f"se || '_link_{TO_SE}'", f"se || '_link_{FROM_SE}'", reverse)


def site_link_id(reverse: bool = False) -> str:
    """Build the ID of the link between the row's site and SE, sender first."""
    return by_direction("site_name || '-' || se", "se || '-' || site_name", reverse)


def cluster_link_id(reverse: bool = False) -> str:
    """Build the ID of the link between the row's cluster and SE; null if the cluster is null."""
    site_and_se = "site_name || '-' || se"
    return by_direction(
        f"cluster || '-' || {site_and_se}", f"{site_and_se} || '-' || cluster", reverse
    )
