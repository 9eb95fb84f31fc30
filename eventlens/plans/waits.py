"""Default watermark delays for out-of-order events in streaming jobs. Feeds not listed here have no delay."""

from eventlens.functions.times import SECOND
from eventlens.sources import feeds

HOT_ITEMS_WATERMARK_DELAY = SECOND
ACCESS_LOG_WATERMARK_DELAY = SECOND
LOGIN_WATERMARK_DELAY = 6 * SECOND
ORDER_WATERMARK_DELAY = 5 * SECOND

WATERMARK_DELAY_BY_TABLE = {
    feeds.BEHAVIOR_LINES.name: HOT_ITEMS_WATERMARK_DELAY,
    feeds.BEHAVIOR_EVENTS.name: HOT_ITEMS_WATERMARK_DELAY,
    feeds.ACCESS_LINES.name: ACCESS_LOG_WATERMARK_DELAY,
    feeds.LOGIN_LINES.name: LOGIN_WATERMARK_DELAY,
    feeds.LOGIN_EVENTS.name: LOGIN_WATERMARK_DELAY,
    feeds.ORDER_LINES.name: ORDER_WATERMARK_DELAY,
    feeds.ORDER_EVENTS.name: ORDER_WATERMARK_DELAY,
}
