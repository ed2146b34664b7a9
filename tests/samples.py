"""Small sample networks whose expected results can be computed by hand. All names and rides are synthetic."""

from datetime import datetime

from spokewise import Period

DECEMBER = Period(datetime(2021, 12, 5), datetime(2021, 12, 25))

# Covers rides on both period boundaries (r1, r3) and one second outside (r4, r5), conflicting station attributes (r2),
# a station with departures only (r6), a round trip (r7) and a cycle (r8).
FIVE_STATIONS_CSV = """\
id,bike,start,end,from,from_id,to,to_id,from_lat,from_lng,to_lat,to_lng,rider
r1,classic,2021-12-05 00:00:00,2021-12-05 00:05:00,Alder,A,Birch,B,40.70,-74.00,40.71,-74.00,member
r2,classic,2021-12-10 08:00:00,2021-12-10 08:04:00,Alder,A,Birch St,B,40.70,-74.00,40.7101,-74.00,casual
r3,classic,2021-12-24 23:50:00,2021-12-25 00:00:00,Alder,A,Cedar,C,40.70,-74.00,40.70,-73.99,member
r4,classic,2021-12-24 23:55:00,2021-12-25 00:00:01,Birch,B,Dogwood,D,40.71,-74.00,40.72,-73.98,member
r5,classic,2021-12-04 23:59:59,2021-12-05 00:06:00,Cedar,C,Dogwood,D,40.70,-73.99,40.72,-73.98,member
r6,classic,2021-12-11 09:00:00,2021-12-11 09:01:30,Elm,E,Alder,A,40.68,-74.02,40.70,-74.00,casual
r7,classic,2021-12-12 10:00:00,2021-12-12 10:00:10,Alder,A,Alder,A,40.70,-74.00,40.70,-74.00,member
r8,classic,2021-12-13 11:00:00,2021-12-13 11:20:00,Dogwood,D,Alder,A,40.72,-73.98,40.70,-74.00,member
"""

# Users 10 and 20 follow each other, 30 to 50 form a cycle, 60 has a follower but follows no one, and 70 is isolated.
USERS_TXT = "10,wren,Wren W\n20,finch,Finch F\n30,heron,H\n40,kite,K\n50,lark,L\n60,owl,O\n70,rook\n"
EDGES_TXT = "10 20\n20 10\n60 10\n30 40\n40 50\n50 30\n50 40\n"
